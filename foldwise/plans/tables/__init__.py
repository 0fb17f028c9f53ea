"""Jobs that profile, clean, split and prepare tables."""
