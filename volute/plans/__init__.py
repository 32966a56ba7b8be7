"""End-to-end jobs that orchestrate table loads, views and indexes."""
