"""Taxi-trip analytics on Spark: ingestion, cleaning, quarterly aggregation, serving, auditing."""

__version__ = "0.1.0"
