"""Install attribution and retention analytics for mobile apps, on Apache Spark."""

__version__ = "0.1.0"
