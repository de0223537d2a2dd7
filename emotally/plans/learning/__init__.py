"""Model training and inference on the archive."""
