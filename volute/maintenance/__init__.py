"""Failure analysis and maintenance planning based on combined logs and service reports."""
