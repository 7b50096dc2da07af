"""Declarative data quality checks and source freshness monitoring."""
