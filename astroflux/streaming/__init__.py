"""Structured Streaming jobs: archives, keyed tables, alerts and enrichment."""
