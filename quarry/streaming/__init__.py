"""Structured Streaming jobs: file-stream ingest, windowed and running
metrics, per-batch sinks and keyed upserts, each with its own checkpoint."""
