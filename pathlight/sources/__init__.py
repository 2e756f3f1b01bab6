"""Readers and writers: catalog/Parquet tables, typed CSV feeds, JDBC sources, sinks."""
