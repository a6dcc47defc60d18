"""Runnable queries and jobs.

Each takes a SparkSession and `data_dir`, a directory of raw tables stored as `<table>.parquet`, and returns a DataFrame.
Jobs that write data also take `output`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
