"""Queries on the daily market feed and the fetch log of failed or incomplete days."""
