"""Operators that prepare text, page and embedding collections for model training."""
