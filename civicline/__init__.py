"""Load, clean, validate and analyse a city's service requests on Apache Spark."""

__version__ = "0.1.0"
