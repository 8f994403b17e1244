"""Retail analytics on PySpark: build reports, models and insights from raw shop tables."""

__version__ = "0.1.0"
