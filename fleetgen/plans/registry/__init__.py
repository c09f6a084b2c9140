"""Queries for plant identity: unregistered, retired, nested and overlapping IDs."""
