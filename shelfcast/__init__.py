"""Shelfcast: demand profiling, quantile target encoding and tree forecasts on Apache Spark."""

__version__ = "0.1.0"
