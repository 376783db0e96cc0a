"""Readers and writers for tables, delivery files, databases and saved results."""
