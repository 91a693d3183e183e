"""Batch and streaming analytics for the logs of a mobile top-up service, on Apache Spark."""

__version__ = "0.1.0"
