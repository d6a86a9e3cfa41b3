"""Structured Streaming jobs that publish to or consume from the sales topic."""
