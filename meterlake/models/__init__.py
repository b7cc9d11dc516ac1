"""Models trained on the usage layers, using DataFrames for features and MLlib for fitting."""
