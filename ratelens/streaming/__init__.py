"""Structured Streaming versions of the ingest, the running aggregates and the token table."""
