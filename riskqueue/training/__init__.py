"""Distributed model fitting and hyperparameter search."""
