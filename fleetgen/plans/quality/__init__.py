"""Queries for the completeness and plausibility of the stored readings."""
