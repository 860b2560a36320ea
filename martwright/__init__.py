"""Spark jobs that load, audit and summarise raw tables into marts and knowledge graphs."""

__version__ = "0.1.0"
