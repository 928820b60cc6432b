"""Readers for input tables, CSV files with headers and raw trade API responses."""
