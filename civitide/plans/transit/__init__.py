"""Plans for the transit schedule and its live arrival feed."""
