"""Tillhouse: a retail sales warehouse on Spark, from point-of-sale order lines to reports."""

__version__ = "0.1.0"
