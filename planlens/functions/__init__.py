"""Column expressions: JSON and CSV parsing, charges and cost text."""
