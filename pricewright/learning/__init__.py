"""Distributed training, hyperparameter search and inference for regression models."""
