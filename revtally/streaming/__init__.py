"""Structured Streaming jobs over a folder of arriving review files."""
