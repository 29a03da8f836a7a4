"""Monitoring and analytics for a fleet of GPU inference servers, on Apache Spark."""

__version__ = "0.1.0"
