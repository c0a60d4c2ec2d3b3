"""Readers and writers: Parquet tables, CSV path files, JDBC and the catalog."""
