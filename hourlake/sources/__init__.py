"""Data sources and sinks: landed files, stored tables and scratch space."""
