"""Structured Streaming jobs: topics replayed as streams, keyed tables kept
current, continuous enrichment with changing tables, and running counts."""
