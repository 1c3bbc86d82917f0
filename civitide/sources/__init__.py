"""Readers for raw tables, schedule files, JSON messages, open-data portals and replayed feeds."""
