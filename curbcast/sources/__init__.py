"""Readers and writers: the Parquet tables, raw CSV feeds and stored tables."""
