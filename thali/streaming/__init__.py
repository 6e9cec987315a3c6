"""Structured Streaming jobs over landed delivery batches and order files."""
