"""Churn analytics for subscription businesses, built on Spark DataFrames and MLlib."""

__version__ = "0.1.0"
