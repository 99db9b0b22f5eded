"""Curbline: Spark jobs that load, validate and analyse a data lake of taxi and for-hire trip records."""

__version__ = "0.1.0"
