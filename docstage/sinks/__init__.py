"""Append-only staging tables with atomic commits."""
