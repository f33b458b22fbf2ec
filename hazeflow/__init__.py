"""Hazeflow: ingest an air-quality feed and analyse it with Spark batch and streaming jobs."""

__version__ = "0.1.0"
