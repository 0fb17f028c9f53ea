"""Jobs that fit, tune and select models."""
