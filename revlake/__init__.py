"""Spark jobs over the files and change history of many version-controlled repositories."""

__version__ = "0.1.0"
