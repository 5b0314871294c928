"""Hourly weather and air-quality analytics for any number of sites, on Apache Spark."""

__version__ = "0.1.0"
