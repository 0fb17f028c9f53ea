"""Profiling, cleaning, splitting and preprocessing of raw tables for model training."""
