"""Readers and writers: landed tables, CSV text, the parquet warehouse and JDBC."""
