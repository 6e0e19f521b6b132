"""Readers and writers for input tables, the output store, files, CSV, databases and the catalog."""
