"""Structured Streaming jobs: topic ingest, console monitor, continuous report."""
