"""Data quality checks for searches, API responses and stored tables."""
