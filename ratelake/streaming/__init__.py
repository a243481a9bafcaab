"""Structured Streaming versions of the conversion, matching and monitoring jobs."""
