"""Structured Streaming jobs over the application log: rating extraction, parsing, per-user
recent-ratings state and live recommendations."""
