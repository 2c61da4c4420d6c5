"""Datasets and reports computed from the ride fact table."""
