"""I/O for Parquet tables, CSV exports, JSON documents and scratch folders."""
