"""Identify the full and partial years covered by the history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetgen.functions.calendar import MONTHS_PER_YEAR


def compute_year_coverage(monthly: DataFrame) -> DataFrame:
    """Count distinct months per year across the fleet. A year is full if all 12 have data."""
    n_months = expr("bit_count(bit_or(shiftleft(1, month))) AS n_months")
    coverage = monthly.groupBy("year").agg(n_months)
    return coverage.selectExpr("*", f"n_months = {MONTHS_PER_YEAR} AS is_full")


def label_years(monthly: DataFrame) -> DataFrame:
    """Build headers for each year (``*`` if partial) and the full-year average (``Avg 2020-25``).

    The unpartitioned window processes only one row per year.
    """
    first, latest = (
        f"string({agg}(IF(is_full, year, NULL)) OVER ())" for agg in ("min", "max")
    )
    return compute_year_coverage(monthly).selectExpr(
        "*",
        "string(year) || IF(is_full, '', '*') AS label",
        f"'Avg ' || {first} || '-' || right({latest}, 2) AS avg_label",
    )


@dataclass(frozen=True)
class Years:
    """The years used as columns in annual tables, in ascending order."""

    covered: tuple[int, ...]
    full: tuple[int, ...]

    @classmethod
    def of(cls, monthly: DataFrame) -> "Years":
        coverage = sorted(
            compute_year_coverage(monthly).select("year", "is_full").collect()
        )
        return cls(
            covered=tuple(year for year, _ in coverage),
            full=tuple(year for year, is_full in coverage if is_full),
        )

    @property
    def latest_full(self) -> int | None:
        return max(self.full, default=None)

    @property
    def average_label(self) -> str | None:
        """The column header for the average over full years, e.g. ``Avg 2020-25``."""
        return f"Avg {self.full[0]}-{str(self.full[-1])[-2:]}" if self.full else None

    def latest_full_only(self, df: DataFrame) -> DataFrame:
        """Filter to the latest full year. The result is empty if no year is full."""
        return df.filter(col("year").isin(*self.full[-1:]))
