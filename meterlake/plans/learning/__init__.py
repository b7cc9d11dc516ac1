"""Model training and inference jobs that run on the data layers."""
