"""DataFrame-to-DataFrame analytics.

Operators represent energy as decimals or integer watt-hours, so results do not depend on
partitioning or row order. Readings are pre-aggregated to plant-day grain or coarser before they are
shuffled by plant. This limits skew: a plant's shuffle size is bounded by its number of days,
regardless of how many rows it reports.
"""
