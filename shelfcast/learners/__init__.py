"""Regressors, cross-validation and hyperparameter search."""
