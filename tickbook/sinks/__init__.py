"""Idempotent writers that can be rerun without creating duplicates."""
