"""Keyword and semantic search over the service reports."""
