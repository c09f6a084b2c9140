"""Streaming queries, each driven by a replay of the input tables with restarts between batches."""
