"""Deduplicated daily totals for a stream that may deliver readings more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetgen.functions.calendar import HAS_VALID_DATE, is_in_days
from fleetgen.operators.backlog import list_days
from fleetgen.operators.joins import bloom_filter_matches
from fleetgen.operators.rollup import PLANT_DAY_KEYS, aggregate_plant_days
from fleetgen.schemas import DATE, LONG, READINGS_SCHEMA, SUMMED_MWH_TYPE, record
from fleetgen.session import materialize
from fleetgen.sources.table import Table
from fleetgen.streaming.runner import LiveTable

# A plant-day can contain duplicates only if it has more rows than bits set in its hour bitmask.
_MAY_HAVE_DUPLICATES = "n_rows > bit_count(slot_bits)"


def _aggregate_days_with_bitmask(readings: DataFrame) -> DataFrame:
    """Aggregate by plant-day, adding ``slot_bits``: one bit per hour seen and one for null hours.

    Out-of-range hours may collide with another bit. That can only cause false positives in the
    duplicate check.
    """
    return aggregate_plant_days(
        readings, expr("bit_or(shiftleft(1L, nvl(local_hour, 63))) AS slot_bits")
    )


class DeduplicatedDailyTotals(LiveTable):
    """Daily totals that count identical readings once, however far apart they arrive.

    ``dropDuplicates`` would shuffle every reading and keep it in the state store indefinitely.
    Instead, each plant-day stores a bitmask of the hours seen and is updated incrementally as long
    as no hour repeats. When one does, the plant-day is deduplicated and recomputed from a Parquet
    copy of the raw readings. A replayed batch is handled like any other duplicate.

    Both tables are partitioned by day, so a batch reads and rewrites only its own days. If every
    batch spans years, set ``by_quarter`` to avoid writing thousands of small files.
    """

    schema = record(
        local_date=DATE,
        plant_id=LONG,
        n_rows=LONG,
        production_mwh=SUMMED_MWH_TYPE,
        slot_bits=LONG,
    )
    keys = tuple(PLANT_DAY_KEYS)

    def __init__(self, folder: str, spark: SparkSession, by_quarter: bool = False):
        self.partition = "trunc(local_date, 'quarter')" if by_quarter else "local_date"
        folder = f"{folder}/{'by_quarter' if by_quarter else 'by_day'}"
        super().__init__(spark, folder)
        self._arrivals = Table(
            spark, f"{folder}/arrivals", READINGS_SCHEMA, self.partition
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.filter(HAS_VALID_DATE)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrivals.append(batch_df)
        batch_totals = materialize(
            _aggregate_days_with_bitmask(batch_df).selectExpr("*", "true AS is_touched")
        )
        affected_partitions = self.table.partitions_of(batch_totals)
        merged_totals = materialize(
            batch_totals.unionByName(
                self.table.read(affected_partitions), allowMissingColumns=True
            )
            .groupBy(*PLANT_DAY_KEYS)
            .agg(
                expr("sum(n_rows) AS n_rows"),
                expr("sum(production_mwh) AS production_mwh"),
                expr("bit_or(slot_bits) AS slot_bits"),
                expr("count(is_touched) > 0 AS is_touched"),
            )
        )
        needs_recompute = expr(f"is_touched AND {_MAY_HAVE_DUPLICATES}")
        recompute_keys = merged_totals.filter(needs_recompute).select(*PLANT_DAY_KEYS)
        raw_df = self._arrivals.read(affected_partitions).filter(
            is_in_days("local_date", list_days(recompute_keys))
        )
        deduplicated_df = bloom_filter_matches(
            raw_df, recompute_keys, PLANT_DAY_KEYS
        ).distinct()
        recomputed_totals = _aggregate_days_with_bitmask(deduplicated_df).join(
            recompute_keys, PLANT_DAY_KEYS, "left_semi"
        )
        daily_totals = (
            merged_totals.filter(~needs_recompute)
            .drop("is_touched")
            .unionByName(recomputed_totals)
        )
        self.table.commit(
            self.table.stage(self.table.clustered(daily_totals)),
            replacing=affected_partitions,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("slot_bits")
