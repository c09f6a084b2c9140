"""Queries on the jobs that extend, correct, import and export the hourly history."""
