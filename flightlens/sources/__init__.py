"""Readers for flight logs, feed records, live events and lookup tables."""
