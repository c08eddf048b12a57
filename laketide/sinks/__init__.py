"""Sinks: keyed catalog tables, Parquet files, topics and the console."""
