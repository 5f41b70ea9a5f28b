"""Readers and writers for export files, catalog tables, stored tables and input datasets."""
