"""Readers: intake tables, CSV files, and CSV files stored as bytes in the landing log."""
