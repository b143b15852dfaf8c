"""Readers and writers for directories, catalogs, databases and CSV files."""
