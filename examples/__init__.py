"""Examples of extending the library with user code."""
