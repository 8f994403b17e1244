"""Data I/O: input schemas, external CSV files, output tables and scratch storage."""
