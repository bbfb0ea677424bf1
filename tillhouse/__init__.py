"""Retail analytics on Apache Spark: from raw regional feeds to a star schema and reports."""

__version__ = "0.2.0"
