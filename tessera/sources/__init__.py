"""Readers and writers: Parquet tables, landed text lines, catalog tables, sinks."""
