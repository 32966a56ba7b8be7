"""Data sources and sinks: file directories, stored tables and scratch space."""
