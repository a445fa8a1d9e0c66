"""Analytics, hotel recommendations and prediction models for a travel service, on Spark."""

__version__ = "0.1.0"
