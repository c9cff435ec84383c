"""Structured Streaming jobs over arriving fact files."""
