"""Restartable Structured Streaming jobs over the landing log and the listing log."""
