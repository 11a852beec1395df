"""Structured Streaming jobs over landed score lines."""
