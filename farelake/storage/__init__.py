"""Parquet tables whose writes are safe to retry after an interruption, and scratch storage."""
