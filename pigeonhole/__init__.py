"""Pigeonhole: classify issue tracker tickets by subsystem with Apache Spark."""

__version__ = "0.1.0"
