"""Feature screening before model training."""
