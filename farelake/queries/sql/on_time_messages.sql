-- Valid messages that arrived within a day of their booking.
-- uses: valid_messages
SELECT *
FROM valid_messages
WHERE msg_timestamp BETWEEN booking_timestamp AND booking_timestamp + INTERVAL 24 HOURS
