"""Data sources: the plan search service, raw pages, stored tables and legacy CSV files."""
