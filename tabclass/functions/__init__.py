"""Spark SQL expression builders for quoting, missing-value checks, numeric parsing and CSV parsing."""
