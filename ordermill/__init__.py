"""Order analytics for online marketplaces, written as Spark DataFrame jobs."""

__version__ = "0.1.0"
