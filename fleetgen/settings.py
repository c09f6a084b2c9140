"""Settings shared by multiple jobs."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class RunCalendar:
    """The date range of a run, from ``start`` (inclusive) to ``as_of`` (exclusive).

    The run date is a parameter and never read from the system clock, so runs are reproducible.
    """

    start: date
    as_of: date

    @property
    def last_day(self) -> date:
        return self.as_of - timedelta(days=1)

    @property
    def n_days(self) -> int:
        return max((self.as_of - self.start).days, 0)

    @property
    def days(self) -> list[str]:
        """All dates in the range as yyyy-MM-dd strings, in ascending order."""
        return [
            str(self.start + timedelta(days=offset)) for offset in range(self.n_days)
        ]


@dataclass(frozen=True)
class CompletenessRule:
    """A complete day has at least ``threshold * rows_per_plant`` rows times the registry size."""

    rows_per_plant: int = 24
    threshold: Decimal = Decimal("0.8")


# The first day for which the market published plant-level readings.
SOURCE_START = date(2019, 5, 16)

# Default calendar for named queries. The dates are fixed to keep results deterministic.
DEFAULT_CALENDAR = RunCalendar(start=SOURCE_START, as_of=date(2022, 5, 1))
DEFAULT_COMPLETENESS_RULE = CompletenessRule()
