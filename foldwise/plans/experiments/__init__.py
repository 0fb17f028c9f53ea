"""Jobs that analyse tuning histories and benchmark results."""
