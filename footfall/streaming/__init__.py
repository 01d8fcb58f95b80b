"""Structured Streaming jobs: ingest of landed bodies, streaming reports and device state."""
