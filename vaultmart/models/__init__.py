"""Models trained on the typed feeds."""
