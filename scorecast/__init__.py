"""Predict the score of forum posts on Spark, from raw monthly dumps to tuned and saved models."""

__version__ = "0.2.0"
