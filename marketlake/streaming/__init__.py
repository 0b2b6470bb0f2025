"""Structured Streaming jobs that update tables incrementally as files arrive.

Late data must never be dropped, so the jobs use no watermarks. They also avoid unbounded state:
each micro-batch is reduced with the batch operators and written idempotently to a stored table.
Combined with Spark's checkpointing, this gives exactly-once semantics.
"""
