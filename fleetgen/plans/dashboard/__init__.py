"""Queries on the dashboard's key metrics and its annual and seasonal tables."""
