"""Queries on trends, peer comparisons and hourly operations."""
