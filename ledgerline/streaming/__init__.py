"""Structured Streaming jobs: incremental ingest, streaming upsert, stateful monitors."""
