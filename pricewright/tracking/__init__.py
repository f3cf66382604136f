"""Experiments, runs and model versions, stored as regular tables."""
