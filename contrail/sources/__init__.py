"""Readers and writers: Parquet tables, uploaded TSV files and the result store."""
