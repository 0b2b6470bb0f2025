"""The logistics mart: delivery times, on-time performance, freight and routes."""
