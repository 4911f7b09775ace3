"""Sentiment analysis of short posts on Spark: train a model, classify tables and streams, report the results."""

__version__ = "0.1.0"
