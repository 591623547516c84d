"""Readers for the raw exports and descriptive scans over them."""
