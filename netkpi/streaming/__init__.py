"""Structured Streaming jobs (the nested 5G session feed)."""
