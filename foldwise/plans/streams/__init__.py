"""Jobs that replay stored tables through the streaming components."""
