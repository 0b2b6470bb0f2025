"""Batch jobs that populate the lake. Layers exchange data only through stored tables, so each can be rerun alone."""
