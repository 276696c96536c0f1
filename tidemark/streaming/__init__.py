"""Structured Streaming loads of web events."""
