"""Structured Streaming jobs over arriving test rows."""
