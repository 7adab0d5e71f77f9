"""Batch jobs that read from input paths and write tables and reports."""
