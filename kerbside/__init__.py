"""Ingest, store and analyse a feed of predicted vehicle arrivals with Spark."""

__version__ = "0.1.0"
