"""Calendar keys for local dates and hours, computed without converting to timestamps."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOURS_PER_DAY = 24
MONTHS_PER_YEAR = 12

HAS_VALID_DATE = "local_date IS NOT NULL"
HAS_VALID_DATE_AND_HOUR = (
    f"{HAS_VALID_DATE} AND local_hour BETWEEN 0 AND {HOURS_PER_DAY - 1}"
)

# The first day of a reading's month. A date is a cheaper grouping and partition key than a string.
MONTH_START = "trunc(local_date, 'month')"


def to_period(day: str) -> Column:
    """Format a date as yyyy-MM."""
    return expr(f"substring(string({day}), 1, 7)")


def format_month_range(first_day: str, last_day: str) -> Column:
    """Format two dates as a month range in English, such as ``May 2019 - Mar 2021``."""
    first, last = (f"date_format({day}, 'MMM yyyy')" for day in (first_day, last_day))
    return expr(f"{first} || ' - ' || {last}")


def month_number(year: str, month: str) -> Column:
    """Return a continuous month index, where subtracting 12 gives the same month a year earlier."""
    return expr(f"({year}) * {MONTHS_PER_YEAR} + ({month}) - 1")


def to_hour_index(day: str, hour: str) -> Column:
    """Return a continuous hour index, where consecutive hours differ by 1 even across days."""
    return expr(f"bigint(unix_date({day})) * {HOURS_PER_DAY} + ({hour})")


def hour_index_to_date(hour_index: str) -> Column:
    """Convert an hour index to its date."""
    return expr(f"date_from_unix_date(int(floor(({hour_index}) / {HOURS_PER_DAY})))")


def hour_index_to_hour(hour_index: str) -> Column:
    """Convert an hour index to its hour of the day (0 to 23)."""
    return expr(f"int(pmod({hour_index}, {HOURS_PER_DAY}))")


def list_days_in_month(period: str) -> list[str]:
    """List the days of a yyyy-MM month as yyyy-MM-dd strings."""
    month_start = date.fromisoformat(f"{period}-01")
    days = (month_start + timedelta(days=n) for n in range(31))
    return [str(day) for day in days if day.month == month_start.month]


def is_in_days(column: str, days: Iterable[str]) -> Column:
    """Check whether a date column is in ``days`` (yyyy-MM-dd). Supports predicate pushdown."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{column} IN ({literals})" if literals else "false")
