"""Structured Streaming jobs over the record logs and export files."""
