"""Spark jobs that load, profile, rank and model reviews of local businesses."""

__version__ = "0.1.0"
