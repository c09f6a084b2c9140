"""Compare and merge new readings with stored ones."""

from pyspark.sql import DataFrame

from fleetgen.functions.calendar import is_in_days
from fleetgen.operators.backlog import list_days
from fleetgen.operators.feed import (
    IS_ACCEPTED,
    select_accepted_rows,
    classify_requested_days,
)
from fleetgen.operators.rollup import PLANT_DAY_KEYS, aggregate_plant_days, registered
from fleetgen.session import materialize

SLOT_KEYS = ["local_date", "local_hour", "plant_id"]


def anti_join_slots(readings: DataFrame, other: DataFrame) -> DataFrame:
    """Return readings with no match in ``other`` on date, hour and id. Null hours never match.

    ``other`` is deduplicated on the join keys so adaptive query execution can split skewed keys.
    """
    return readings.join(other.select(*SLOT_KEYS).distinct(), SLOT_KEYS, "left_anti")


def diff_plant_days(
    stored: DataFrame, delivered: DataFrame, plants: DataFrame
) -> DataFrame:
    """Return registered plant-days whose row count or total MWh differs between the two inputs."""
    stored_totals = aggregate_plant_days(stored).toDF(
        *PLANT_DAY_KEYS, "n_stored", "stored_mwh"
    )
    delivered_totals = aggregate_plant_days(delivered).toDF(
        *PLANT_DAY_KEYS, "n_delivered", "delivered_mwh"
    )
    measure_cols = ["n_stored", "n_delivered", "stored_mwh", "delivered_mwh"]
    joined = stored_totals.join(delivered_totals, PLANT_DAY_KEYS, "full").fillna(
        0, measure_cols
    )
    changed_days = joined.filter(
        "n_stored != n_delivered OR stored_mwh != delivered_mwh"
    )
    change_kind_sql = "CASE 0 WHEN n_stored THEN 'added' WHEN n_delivered THEN 'removed' ELSE 'changed' END"
    return registered(changed_days, plants).selectExpr(
        *PLANT_DAY_KEYS, *measure_cols, f"{change_kind_sql} AS change_kind"
    )


def find_restatements(
    readings: DataFrame, attempts: DataFrame, feed_rows: DataFrame, plants: DataFrame
) -> DataFrame:
    """Find plant-days where the accepted delivery for a stored day differs from the history.

    Few days are both stored and delivered. They are found first, and both scans are pruned to them.
    """
    is_attempted = is_in_days("local_date", list_days(attempts, "request_date"))
    is_stored = is_in_days("request_date", list_days(readings.filter(is_attempted)))
    redelivered_rows = feed_rows.filter(is_stored)
    accepted_days = materialize(
        classify_requested_days(
            attempts.filter(is_stored), redelivered_rows, plants
        ).filter(IS_ACCEPTED)
    )
    stored = readings.filter(
        is_in_days("local_date", list_days(accepted_days, "request_date"))
    )
    delivered = select_accepted_rows(redelivered_rows, accepted_days, plants).filter(
        "local_date = request_date"
    )
    return diff_plant_days(stored, delivered, plants)
