"""Structured Streaming jobs.

Each job processes the files added since its last run against the same `output`, then stops.
Watermarks are not used, because corrections arrive months late and must still be applied.
"""
