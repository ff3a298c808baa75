"""Structured Streaming jobs: ingest, archive, publish and per-batch bookkeeping."""
