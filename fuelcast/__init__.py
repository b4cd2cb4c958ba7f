"""Fuel-price curation, market analytics and next-day forecasting on Apache Spark."""

__version__ = "0.1.0"
