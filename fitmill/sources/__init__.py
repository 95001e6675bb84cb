"""Readers for tables, CSV files and saved models, and writers for tables, exports and reports."""
