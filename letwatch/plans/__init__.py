"""Batch jobs that read and write stored tables: load, build, refresh, report, export."""
