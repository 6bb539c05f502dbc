"""Metadata-driven warehouse runs, configured by load specifications stored in tables."""
