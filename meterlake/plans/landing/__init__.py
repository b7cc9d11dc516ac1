"""Ingestion of delivered CSV files into string-typed landing tables."""
