"""Ratings, similarity search and machine learning models."""
