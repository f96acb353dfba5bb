"""Operators that prepare training text: deduplication, filtering, redaction, tokenisation."""
