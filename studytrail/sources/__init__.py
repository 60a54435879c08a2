"""Data sources: Parquet tables, directory trees, CSV exports and published daily sheets."""
