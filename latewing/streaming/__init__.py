"""Continuous scoring of trip requests with Structured Streaming."""
