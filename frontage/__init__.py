"""Frontage: site-selection analytics for commercial properties, on Apache Spark."""

__version__ = "0.1.0"
