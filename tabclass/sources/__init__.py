"""Readers that load tables, column-oriented batches and CSV files as typed records."""
