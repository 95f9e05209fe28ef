"""Structured Streaming jobs: continuous ingest and the alert state machine."""
