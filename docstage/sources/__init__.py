"""Readers for the landed page log and the staging tables."""
