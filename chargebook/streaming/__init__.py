"""Structured Streaming jobs that keep the ledger and its views up to date."""
