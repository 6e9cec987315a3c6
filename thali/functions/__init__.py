"""Column-level helpers: text equality, calendar attributes and display formats."""
