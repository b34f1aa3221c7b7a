"""Incremental bronze, silver and gold jobs on plain Apache Spark."""

__version__ = "0.1.0"
