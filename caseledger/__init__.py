"""Maintain a monthly workflow history from a case activity log using Spark."""

__version__ = "0.2.0"
