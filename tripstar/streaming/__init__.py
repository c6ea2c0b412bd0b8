"""Structured Streaming jobs over monthly trip files landing in a folder."""
