"""Plans for weather and heart-rate messages."""
