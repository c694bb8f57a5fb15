"""Models trained on the activity and category tables."""
