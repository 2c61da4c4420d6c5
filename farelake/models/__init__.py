"""Models trained and scored on the ride fact table."""
