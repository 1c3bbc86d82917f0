"""Spark jobs for civic data: transit, riders' posts, open-data portals and sensors."""

__version__ = "0.1.0"
