"""Test helpers: synthetic tables and brute-force reference implementations."""
