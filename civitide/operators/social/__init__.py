"""Operators for social posts by riders and by the transit agency's official accounts."""
