"""The history table of hourly readings."""

from collections.abc import Collection
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgen.functions.calendar import MONTH_START, list_days_in_month, is_in_days
from fleetgen.schemas import DATE, READINGS_SCHEMA, STRING, record
from fleetgen.sources import files
from fleetgen.sources.table import Table

HISTORY_SCHEMA = StructType(
    [*READINGS_SCHEMA, *record(origin=STRING, request_date=DATE)]
)


class Origin(StrEnum):
    """The source from which a reading was loaded into the history."""

    OPENING = "opening"
    FEED = "feed"
    ARCHIVE = "archive"

    @property
    def matches(self) -> str:
        """SQL predicate that matches history rows with this origin."""
        return f"origin = '{self}'"


def with_origin(readings: DataFrame, origin: Origin) -> DataFrame:
    """Convert readings to the history schema. ``request_date`` is null except for feed rows."""
    request_date_expr = (
        "request_date" if origin is Origin.FEED else "date(NULL) AS request_date"
    )
    return readings.selectExpr(
        *READINGS_SCHEMA.names, f"'{origin}' AS origin", request_date_expr
    )


class History(Table):
    """A table of hourly readings, each tagged with its origin.

    New rows are partitioned by month, or by day if ``by_day`` is set, which suits fleets with
    enough daily data to fill whole files. Each partition is named after its first date, so the two
    layouts can be mixed.

    A history can be initialized from an existing Parquet table (the opening readings). That table
    is read in place and never modified, so a large history can be extended without copying it.
    """

    def __init__(self, spark: SparkSession, root: str, by_day: bool = False):
        super().__init__(
            spark, root, HISTORY_SCHEMA, "local_date" if by_day else MONTH_START
        )

    def open_with(self, readings_path: str) -> None:
        """Initialize a new history from the readings at ``readings_path``."""
        if self.exists():
            raise ValueError("Only a new history can take opening readings.")
        self.commit(opening_path=files.qualify_path(self.spark, readings_path))

    def written_since(self, version: int) -> DataFrame:
        """Return rows written after ``version``. Version 0 also includes the opening readings."""
        return super().written_since(version) if version else self.read()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the opening readings that have not been replaced, plus the rows added since.

        ``partitions`` filters only the added rows.
        """
        progress = self.progress
        added_df = super().read(partitions)
        if "opening_path" not in progress:
            return added_df
        opening_df = self.spark.read.schema(READINGS_SCHEMA).parquet(
            progress["opening_path"]
        )
        if replaced_days := progress.get("replaced_days"):
            opening_df = opening_df.filter(
                ~is_in_days("local_date", replaced_days).eqNullSafe(True)
            )
        return with_origin(opening_df, Origin.OPENING).unionByName(added_df)

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Return the rows for the given yyyy-MM-dd days, pruning other months' partitions."""
        return self.read(_get_partitions_for_days(days)).filter(
            is_in_days("local_date", days)
        )

    def replace_days(self, days: Collection[str], df: DataFrame, **progress) -> None:
        """Atomically delete the rows for ``days`` and add ``df``, rewriting no other partitions."""
        partitions = _get_partitions_for_days(days)
        unchanged_df = super().read(partitions).filter(~is_in_days("local_date", days))
        draft_id = self.stage(unchanged_df.unionByName(df))
        replaced_days = self.progress.get("replaced_days", {}) | dict.fromkeys(
            days, int(draft_id)
        )
        self.commit(
            draft_id, replacing=partitions, replaced_days=replaced_days, **progress
        )

    def changes_since(
        self, version: int, recompute_months: Collection[str] = ()
    ) -> tuple[list[str], DataFrame]:
        """Return the months to invalidate and the rows to add to aggregates built at ``version``.

        A yyyy-MM month is invalidated if it is in ``recompute_months`` or one of its days was
        replaced after ``version``. All rows are returned for those months, and only new rows for
        the others.
        """
        replaced_days = self.progress.get("replaced_days", {})
        stale_months = sorted(
            {
                *recompute_months,
                *(
                    day[:7]
                    for day, day_version in replaced_days.items()
                    if day_version > version
                ),
            }
        )
        stale_days = [
            day for month in stale_months for day in list_days_in_month(month)
        ]
        new_df = self.written_since(version).filter(
            ~is_in_days("local_date", stale_days)
        )
        return stale_months, (
            new_df.unionByName(self.read_days(stale_days)) if stale_months else new_df
        )


def _get_partitions_for_days(days: Collection[str]) -> set[str]:
    return {*days, *(f"{day[:-2]}01" for day in days)}
