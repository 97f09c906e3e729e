"""Climate risk scores for places to live, computed with Apache Spark."""

__version__ = "0.1.0"
