"""Models that are trained on the catalogue, persisted, and reloaded for inference."""
