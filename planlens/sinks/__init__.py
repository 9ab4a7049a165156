"""Data sinks: CSV exports and Parquet tables with idempotent loads."""
