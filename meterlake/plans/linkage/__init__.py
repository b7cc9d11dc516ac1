"""Detect, quarantine and repair broken references between readings, meters and service points."""
