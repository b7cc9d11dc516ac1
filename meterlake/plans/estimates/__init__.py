"""Sketch-based approximate metrics, for refreshes where exact computation is too expensive."""
