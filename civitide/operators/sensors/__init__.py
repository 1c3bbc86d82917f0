"""Sensor messages: nested JSON payloads with weather observations and heart rates."""
