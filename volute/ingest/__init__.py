"""Ingestion of delivered CSV files and reports into typed tables: validation, loads and merges."""
