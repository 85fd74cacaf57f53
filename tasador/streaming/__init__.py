"""Structured Streaming jobs that keep the cube and its views current."""
