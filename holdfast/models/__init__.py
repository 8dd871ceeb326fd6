"""Churn model training, scoring and experiments, built on MLlib."""
