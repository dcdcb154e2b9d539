"""Readers and writers for input tables, files, stored tables, databases and web services."""
