"""PII detection and masking using fixed patterns and a character-level BiLSTM-CRF."""
