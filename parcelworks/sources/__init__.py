"""I/O for databases, CSV files, stored tables and the shared scratch space."""
