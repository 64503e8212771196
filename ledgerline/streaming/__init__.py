"""Structured Streaming jobs over the sensor feed."""
