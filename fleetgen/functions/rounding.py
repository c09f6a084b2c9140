"""Exact half-even rounding of ratios.

Reports round in stages (month, then year, then percentage), so an incorrectly rounded tie
propagates to the next stage. All arithmetic here uses decimal types.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark keeps only 6 decimal places when dividing high-precision sums, which can create a false tie.
# This operand type preserves 18 and is wide enough for counts, capacities and rounded energy.
_OPERAND_TYPE = "DECIMAL(20, 2)"


def round_ratio(numerator: str, denominator: str, decimals: int = 0) -> Column:
    """Divide two values of at most 2 decimal places and round; null if the denominator is 0."""
    quotient = f"try_divide(CAST({numerator} AS {_OPERAND_TYPE}), CAST({denominator} AS {_OPERAND_TYPE}))"
    return expr(f"bround({quotient}, {decimals})")


def percent(part: str, total: str, decimals: int = 1) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return round_ratio(f"({part}) * 100", total, decimals)
