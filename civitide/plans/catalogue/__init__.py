"""Plans for the open-data catalogue."""
