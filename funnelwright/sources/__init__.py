"""Schemas, and readers and writers for Parquet, CSV, the Spark catalog and SQL databases."""
