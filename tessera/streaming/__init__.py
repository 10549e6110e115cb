"""Structured Streaming jobs over loads that land as files in a folder."""
