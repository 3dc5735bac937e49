"""Structured Streaming jobs over page extracts."""
