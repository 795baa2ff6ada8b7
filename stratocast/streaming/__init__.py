"""Structured Streaming jobs: landed-file ingest and per-micro-batch upserts of the star schema."""
