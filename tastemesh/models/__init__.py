"""Models trained on ratings."""
