"""Structured Streaming jobs: continuous ingestion into the warehouse and a live revenue report."""
