"""Structured Streaming jobs: extracts read as streams, current cells kept in the
state store, and labels upserted by tract as rows arrive."""
