"""Weather, market-price and location data jobs for Apache Spark."""

__version__ = "0.3.0"
