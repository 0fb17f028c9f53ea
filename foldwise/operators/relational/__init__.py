"""Exact ranking, quantile, join and reshape operators that handle skewed data."""
