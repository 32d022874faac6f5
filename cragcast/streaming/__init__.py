"""Structured Streaming jobs that keep the merged tables up to date."""
