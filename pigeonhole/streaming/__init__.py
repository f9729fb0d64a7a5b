"""Structured Streaming jobs over incoming pages and the ticket snapshot feed."""
