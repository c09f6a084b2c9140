"""Heatmap scores and variance bands used for conditional formatting in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Capacity factors, in percent, that map to scores of 0, 0.5 and 1.
CAPACITY_FACTOR_ANCHORS = (0, 40, 85)

Anchor = str | int


def _linear_scale_sql(value: str, low: Anchor, high: Anchor) -> str:
    return f"""
        CASE
            WHEN {value} >= {high} THEN 1
            WHEN {value} <= {low} THEN 0
            ELSE double({value} - ({low})) / double({high} - ({low}))
        END"""


def two_point_heat_score(value: str, low: Anchor, high: Anchor) -> Column:
    """Scale linearly from 0 at ``low`` to 1 at ``high``. A value equal to both scores 1."""
    return expr(_linear_scale_sql(value, low, high))


def three_point_heat_score(
    value: str, low: Anchor, middle: Anchor, high: Anchor
) -> Column:
    """Interpolate linearly through 0 at ``low``, 0.5 at ``middle`` and 1 at ``high``, clamped."""
    lower = _linear_scale_sql(value, low, middle)
    upper = _linear_scale_sql(value, middle, high)
    return expr(f"IF({value} >= {middle}, 1 + {upper}, {lower}) / 2")


def capacity_factor_heat_score(cf_pct: str) -> Column:
    """Score a capacity factor against fixed anchors so colours are comparable across years."""
    return three_point_heat_score(cf_pct, *CAPACITY_FACTOR_ANCHORS)


def variance_band(
    diff_gwh: str, tolerance_gwh: int = 10, threshold_gwh: int = 50
) -> Column:
    """Classify the variance of metered minus published output. All bounds are exclusive."""
    return expr(f"""
        CASE
            WHEN {diff_gwh} IS NULL THEN 'unpublished'
            WHEN {diff_gwh} < -{threshold_gwh} THEN 'shortfall'
            WHEN {diff_gwh} > {threshold_gwh} THEN 'excess'
            WHEN abs({diff_gwh}) < {tolerance_gwh} THEN 'match'
            ELSE 'unflagged'
        END""")
