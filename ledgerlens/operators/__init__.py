"""Reusable relational steps over payments: cohorts, behaviour reports,
distributions, data quality, sampling, features, metrics and models."""
