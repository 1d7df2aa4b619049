"""Credit-risk scoring and collections ranking on Spark."""

__version__ = "0.1.0"
