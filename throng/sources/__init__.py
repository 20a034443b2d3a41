"""Readers and writers for CSV files, taxonomy documents, settings tables and shared folders."""
