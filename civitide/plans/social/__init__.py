"""Plans for social posts."""
