"""Hiring-funnel analytics on PySpark: cleaning, reports, statistical tests, forecasts and streaming."""

__version__ = "0.1.0"
