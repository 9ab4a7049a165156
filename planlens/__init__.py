"""Collect, validate and analyse health-insurance plan listings on Spark."""

__version__ = "0.1.0"
