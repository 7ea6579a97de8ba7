"""Structured Streaming jobs over the update feed and landing CSV files."""
