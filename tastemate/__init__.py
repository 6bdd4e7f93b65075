"""User-based collaborative filtering on Spark: similarities, neighbours, predictions and recommendations."""

__version__ = "0.1.0"
