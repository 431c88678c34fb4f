"""Retail sales analytics on Spark: ingest and validate exports, and build the sales warehouse."""

__version__ = "0.1.0"
