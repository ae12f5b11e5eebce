"""Ingest, maintain and analyse weather observations for multiple cities on Spark."""

__version__ = "0.1.0"
