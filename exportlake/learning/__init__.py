"""Models trained on the order and item tables."""
