"""Data I/O: explicit schemas, delimited files, output tables and shared scratch space."""
