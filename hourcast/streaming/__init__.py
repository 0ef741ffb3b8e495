"""Structured Streaming jobs: live hourly counts, window checks and forecast error."""
