"""Utility meter data on Spark: unified model, masked usage facts, summaries and quality reports."""
