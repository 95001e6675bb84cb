"""Fraud classification and trip-duration regression on Spark, from raw CSV lines to reports."""

__version__ = "0.1.0"
