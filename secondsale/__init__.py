"""Predict which marketplace customers will buy from a seller again, with Apache Spark."""

__version__ = "0.1.0"
