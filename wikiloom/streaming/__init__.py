"""Structured Streaming jobs: feed monitoring, ingest, vector upkeep and
prompt building as data arrives."""
