"""Structured Streaming jobs over sales exports arriving as files."""
