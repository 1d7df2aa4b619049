"""Fitted encoders and classifiers for batch inference in Spark tasks."""
