"""Live feed ingestion: dead-letter invalid messages and deduplicate redelivered ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from farelake.functions.rides import fingerprint
from farelake.functions.time import SECONDS_PER_DAY, seconds_between, utc_date
from farelake.quality.rules import VALIDITY_FIELDS, is_valid, rejection_reason
from farelake.schema import RIDE_FIELDS
from farelake.sources.decode import decode_messages
from farelake.streaming.state import StatefulStreamingJob, append_deduplicated

MAX_LATENESS_SECONDS = SECONDS_PER_DAY


def decode_snapshots(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode only the given ride fields and those required by the validation rules."""
    return decode_messages(messages, dict.fromkeys([*fields, *VALIDITY_FIELDS]))


def is_live_demand() -> Column:
    """Return whether a snapshot is valid and reached the broker within a day of its booking."""
    delay_seconds = seconds_between("booking_timestamp", "kafka_timestamp")
    return is_valid() & delay_seconds.between(0, MAX_LATENESS_SECONDS)


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Return the Kafka records with a rejection `reason` column, null for valid records."""
    return _with_rejection_reason(
        decode_messages(messages, VALIDITY_FIELDS, keep_raw=True)
    )


def _with_rejection_reason(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.select(
        *("key", "value", "topic", "partition", "offset"),
        col("kafka_timestamp").alias("timestamp"),
        rejection_reason().alias("reason"),
    )


class DeadLetterRouter(StatefulStreamingJob):
    """Routes each message to either `accepted` (decoded) or `dead_letters` (raw bytes)."""

    def update(self, messages: DataFrame) -> None:
        self.flows.apply(
            "dead_letters", decode_messages(messages, keep_raw=True), self._split
        )

    def accepted(self) -> DataFrame:
        return self.log("accepted").read()

    def read(self) -> DataFrame:
        """Return the rejected Kafka records with their reason, ready to be fixed and replayed."""
        return self.log("dead_letters").read()

    def _split(self, load: str, df: DataFrame) -> None:
        is_accepted = rejection_reason().isNull()
        self.log("accepted").append(
            load, df.filter(is_accepted).drop("key", "value", "well_formed")
        )
        self.log("dead_letters").append(
            load, _with_rejection_reason(df.filter(~is_accepted))
        )


class EventDeduplicator(StatefulStreamingJob):
    """Deduplicates valid snapshots, regardless of how far apart the duplicates arrive.

    Duplicates share a booking day, so a batch is only checked against fingerprints from its days.
    """

    def update(self, messages: DataFrame) -> None:
        events = decode_messages(messages).select(
            *RIDE_FIELDS,
            fingerprint().alias("fingerprint"),
            utc_date("booking_timestamp").alias("day"),
        )
        self.flows.apply("distinct_events", events, self._append, keep=is_valid())

    def read(self) -> DataFrame:
        return self.log("distinct_events", "day").read().select(*RIDE_FIELDS)

    def _append(self, load: str, events: DataFrame) -> None:
        append_deduplicated(
            self.log("distinct_events", "day"), load, events, ["fingerprint"]
        )
