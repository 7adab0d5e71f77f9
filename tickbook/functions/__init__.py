"""Scalar expressions for game rules, dates, and parsing typed values from text."""
