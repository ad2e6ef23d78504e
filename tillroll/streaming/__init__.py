"""Structured Streaming versions of the sales models and order validation."""
