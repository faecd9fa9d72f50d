"""Structured Streaming jobs: bronze ingest and live KPIs."""
