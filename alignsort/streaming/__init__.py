"""Structured Streaming jobs over landing SAM lines and deliveries."""
