"""Structured Streaming jobs over a growing page store or listings feed."""
