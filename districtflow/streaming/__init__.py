"""Structured Streaming jobs over the task log and file listings."""
