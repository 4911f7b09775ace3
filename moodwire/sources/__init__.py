"""Readers and writers for input tables, CSV and JSON files, saved models and the result store."""
