"""Readers and writers for tables, CSV files, JSON documents and the shared working directory."""
