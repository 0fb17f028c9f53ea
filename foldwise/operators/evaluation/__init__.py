"""Evaluate and combine prediction tables. Rows have a 0/1 `label` and a `score`, the probability of class 1."""
