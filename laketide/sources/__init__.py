"""Scans: message topics, Parquet folders, line files and catalog tables."""
