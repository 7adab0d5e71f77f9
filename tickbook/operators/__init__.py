"""Reusable DataFrame operators that handle data skewed towards a single match or player."""
