"""Structured Streaming jobs over the incoming review-text stream."""
