"""Load, validate and analyse monthly economic indicators with Apache Spark."""

__version__ = "0.1.0"
