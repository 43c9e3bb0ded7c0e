"""Shelfcast: item-by-outlet sales forecasting on Spark, from raw data to blended predictions."""

__version__ = "0.1.0"
