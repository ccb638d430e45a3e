"""Model training, validation and inference."""
