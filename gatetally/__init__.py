"""Revenue, attendance and marketing analytics for ticketed venues, on Apache Spark."""

__version__ = "0.1.0"
