"""Daymark: daily growth reporting and snapshot ingestion for a video service, built on PySpark."""

__version__ = "0.1.0"
