"""Structured Streaming jobs over topic archives and file logs."""
