"""Trend reports, archives and metrics for streams of short social posts, on Apache Spark."""

__version__ = "0.1.0"
