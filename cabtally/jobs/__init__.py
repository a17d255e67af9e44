"""Batch jobs that read from and write to storage."""
