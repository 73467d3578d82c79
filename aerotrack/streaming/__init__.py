"""Structured Streaming jobs: snapshot ingest, hourly counts and movement detection."""
