"""Analyse tuning experiment and benchmark histories: defaults, tunability, convergence and portfolios.

A trial table has one row per evaluated configuration. `dataset`, `model`, `method` and the data `fraction`
identify a study, `trial_no` orders its trials, and a higher `score` is better.
"""
