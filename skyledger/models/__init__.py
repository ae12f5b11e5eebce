"""Models trained on weather observations."""
