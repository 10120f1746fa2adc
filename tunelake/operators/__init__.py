"""Reusable DataFrame operators with no knowledge of the music domain."""
