"""Readers for the order tables and the table store the warehouse writes to."""
