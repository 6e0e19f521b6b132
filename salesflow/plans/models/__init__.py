"""Models trained on the stored orders."""
