"""Readers for stored tables, recordings, decoded logs and CSV folders."""
