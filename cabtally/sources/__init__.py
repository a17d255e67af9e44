"""Readers and writers: CSV exports, the raw zone, Parquet tables, the run log and JDBC."""
