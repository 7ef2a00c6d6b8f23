"""Data sources and sinks: source tables, CSV files, stored tables and lookup services."""
