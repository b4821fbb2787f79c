"""I/O for staging inputs, stored tables, SQL databases and scratch space."""
