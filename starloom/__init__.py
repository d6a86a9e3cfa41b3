"""Starloom: load wide sales records into a star schema with Spark, in batch or as a stream."""

__version__ = "0.1.0"
