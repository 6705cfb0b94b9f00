"""Usage and spend analytics for language-model API traffic, on Apache Spark."""

__version__ = "0.1.0"
