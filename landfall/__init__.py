"""Landfall loads landed API responses, exports and change feeds into tables using Apache Spark."""

__version__ = "0.2.0"
