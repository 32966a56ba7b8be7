"""Data quality checks on loaded data: row counts, key constraints and consistency between reports and tables."""
