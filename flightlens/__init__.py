"""Flight delay analytics on Apache Spark: ingestion, marts, reports, streams and models."""

__version__ = "0.1.0"
