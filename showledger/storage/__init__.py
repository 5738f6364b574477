"""Parquet table storage for jobs, with atomic commits."""
