"""Profiling, response modelling and scoring of call campaigns on Apache Spark."""

__version__ = "0.1.0"
