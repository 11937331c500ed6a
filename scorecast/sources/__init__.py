"""I/O for input tables, raw dumps, JSON tables, batched tables and scratch space."""
