"""Structured Streaming jobs over the request, serving and feedback logs."""
