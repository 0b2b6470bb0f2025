"""Data sources and sinks: declared schemas, CSV ingestion, the lake and scratch storage."""
