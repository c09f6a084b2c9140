"""A table of monthly totals per plant, maintained incrementally from the history table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetgen.operators.backlog import list_days
from fleetgen.operators.rollup import (
    aggregate_unrounded_months,
    round_monthly_output,
    select_sold_plants,
)
from fleetgen.schemas import DATE, LONG, STRING, SUMMED_MWH_TYPE, record
from fleetgen.session import materialize
from fleetgen.sources.history import History
from fleetgen.sources.table import Table

_SCHEMA = record(
    period=STRING,
    plant_id=LONG,
    n_rows=LONG,
    production_mwh=SUMMED_MWH_TYPE,
    change_kind=STRING,
)
_SALES_SCHEMA = record(plant_id=LONG, owned_to=DATE)
_KEY_COLUMNS = ["period", "plant_id"]


class MonthlyTable:
    """Monthly per-plant aggregates of ``history``, stored under ``root`` and partitioned by year.

    Sums are stored unrounded and rounded on read, because incrementing rounded values would drift
    from a full rebuild. ``change_kind`` is ``kept`` initially, then ``inserted`` or ``updated``.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: History, plants: DataFrame
    ):
        self._table = Table(spark, root, _SCHEMA, "left(period, 4)")
        self._history = history
        self._plants = plants

    def read(self) -> DataFrame:
        return round_monthly_output(self._table.read())

    def plant_months(self) -> DataFrame:
        """Return the table with the schema of ``rollup.plant_months``, as input for the reports."""
        date_exprs = "year(date(period)) AS year", "month(date(period)) AS month"
        return self.read().selectExpr(
            *date_exprs, "plant_id", "period", "n_rows", "production_mwh"
        )

    def refresh(self, months_to_recompute: Collection[str] = ()) -> None:
        """Build the table, or merge in history and plant sale changes since the last refresh.

        New rows are added to the stored sums. A month is recomputed from its readings if it has a
        revised day, is affected by a new, redated or withdrawn sale, or is listed (as yyyy-MM) in
        ``months_to_recompute``. The history version and the sales are committed with the sums, so
        nothing is double-counted.
        """
        version = self._history.version
        merged_version = self._table.progress.get("history_version")
        if merged_version is None:
            monthly_df = aggregate_unrounded_months(self._history.read(), self._plants)
            self._store(monthly_df.withColumn("change_kind", lit("kept")), (), version)
            return
        recomputed_months, changes_df = self._history.changes_since(
            merged_version, [*months_to_recompute, *self._resold_months()]
        )
        if merged_version < version or recomputed_months:
            deltas_df = materialize(
                aggregate_unrounded_months(changes_df, self._plants)
            )
            years = {
                *self._table.partitions_of(deltas_df),
                *(period[:4] for period in recomputed_months),
            }
            self._store(
                _apply_deltas(self._table.read(years), deltas_df, recomputed_months),
                years,
                version,
            )

    def _resold_months(self) -> list[str]:
        """Return the stored months in the range spanning the old and new dates of changed sales."""
        previous_sales_df = self._table.attachment("sales", _SALES_SCHEMA).toDF(
            "plant_id", "was_owned_to"
        )
        joined_df = previous_sales_df.join(
            select_sold_plants(self._plants), "plant_id", "full"
        )
        min_date, max_date = (
            joined_df.filter("NOT was_owned_to <=> owned_to")
            .selectExpr("explode(array(was_owned_to, owned_to)) AS day")
            .selectExpr("string(min(day))", "string(max(nvl(day, DATE '9999-12-31')))")
            .first()
        )
        if min_date is None:
            return []
        affected_df = self._history.read().filter(
            f"local_date > DATE '{min_date}' AND local_date <= DATE '{max_date}'"
        )
        return sorted({day[:7] for day in list_days(affected_df)})

    def _store(
        self, monthly_df: DataFrame, years: Collection[str], version: int
    ) -> None:
        staged = self._table.stage(self._table.clustered(monthly_df))
        sales_attachment = self._table.attach(
            staged, "sales", select_sold_plants(self._plants)
        )
        self._table.commit(
            staged, replacing=years, history_version=version, **sales_attachment
        )


def _apply_deltas(
    stored_df: DataFrame, deltas_df: DataFrame, recomputed_months: list[str]
) -> DataFrame:
    """Add the deltas to the stored sums. In ``recomputed_months``, replace the sums instead."""
    renamed_deltas_df = deltas_df.selectExpr(
        *_KEY_COLUMNS, "n_rows AS n_gained", "production_mwh AS gained_mwh"
    )
    joined_df = stored_df.join(renamed_deltas_df, _KEY_COLUMNS, "full").withColumn(
        "stands", ~col("period").isin(recomputed_months)
    )
    return joined_df.filter("stands OR n_gained > 0").selectExpr(
        *_KEY_COLUMNS,
        "IF(stands, zeroifnull(n_rows), 0) + zeroifnull(n_gained) AS n_rows",
        "IF(stands, zeroifnull(production_mwh), 0) + zeroifnull(gained_mwh) AS production_mwh",
        """CASE
            WHEN n_gained IS NULL THEN change_kind
            WHEN n_rows IS NULL THEN 'inserted'
            ELSE 'updated'
        END AS change_kind""",
    )
