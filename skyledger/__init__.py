"""Collect, warehouse and analyse asteroid, space-news and space-weather feeds on Spark."""

__version__ = "0.1.0"
