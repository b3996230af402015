"""Structured Streaming jobs over the helpdesk tables."""
