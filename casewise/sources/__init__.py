"""Readers and writers: delimited text, raw delivered lines, Parquet layers and catalog tables."""
