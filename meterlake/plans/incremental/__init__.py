"""Incremental updates that apply each delivery to the stored tables without a full rebuild."""
