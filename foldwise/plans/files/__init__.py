"""Jobs that read and write files."""
