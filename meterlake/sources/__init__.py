"""Data sources and sinks: feed definitions, file readers and stored tables."""
