"""Readers and writers: CSV, XML, Parquet and JDBC, plus staging, validation and merging."""
