"""Structured Streaming jobs over the booking log."""
