"""Marketplace analytics on Spark: builds accounting, logistics and marketing marts from raw CSV exports."""

__version__ = "0.1.0"
