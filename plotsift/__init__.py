"""Land screening on Spark: identify residential land that is still available for development."""

__version__ = "0.1.0"
