"""A ride-hailing lakehouse on PySpark: ingestion, a star schema, quality checks and analytics."""

__version__ = "0.1.0"
