"""Churn prediction over monthly customer tables, built on Spark DataFrames and MLlib."""

__version__ = "0.1.0"
