"""Sinks for Parquet tables and GeoJSON layers on any Spark-supported file system."""
