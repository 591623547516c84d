"""Writes with explicit save modes, round-trip-safe CSV, catalog tables and batch bookkeeping."""
