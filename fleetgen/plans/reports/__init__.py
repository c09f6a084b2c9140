"""Queries for the analysts' monthly reports and reconciliation against published totals."""
