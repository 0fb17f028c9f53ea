"""Jobs that evaluate and ensemble stored out-of-fold predictions."""
