"""Triggered streaming flows and the tables they maintain."""
