"""Gradient-boosted tree forecasts, hyperparameter search, and entrant and team effects."""
