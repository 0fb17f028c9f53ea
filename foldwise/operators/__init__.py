"""Generic DataFrame operators. They accept any table and column names, and do not depend on stored tables."""
