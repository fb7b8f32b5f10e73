"""Structured Streaming jobs: recurring loads over arriving responses."""
