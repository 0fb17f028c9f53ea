"""Hyperparameter search, and model selection and ensembling from a portfolio."""
