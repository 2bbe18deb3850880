"""Structured Streaming jobs over arriving notes: ingest, windowing and term totals."""
