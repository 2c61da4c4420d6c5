"""Data quality: in-pipeline rules, integrity checks and audits."""
