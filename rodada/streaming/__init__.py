"""Structured Streaming jobs over arriving trip files and feed snapshots."""
