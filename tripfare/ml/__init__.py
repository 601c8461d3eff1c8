"""Fare models on Spark ML: feature preparation, regressions, tuning and pricing."""
