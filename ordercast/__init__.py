"""Ordercast: predict who will order which product next, from a shop's behaviour log, on Spark."""

__version__ = "0.1.0"
