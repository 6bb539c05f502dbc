"""Resumable loads, their progress journal and fault injection for recovery drills."""
