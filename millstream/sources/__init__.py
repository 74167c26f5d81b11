"""Readers: Parquet databases, JSON dataset folders, record feeds and topic logs."""
