"""Validate the plant registry and handle unregistered ids, retired ids, sub-units and sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, year

from fleetgen.functions.energy import to_rounded_gwh
from fleetgen.functions.parsing import plant_id_in_name
from fleetgen.operators.graph import resolve_chains
from fleetgen.operators.joins import bloom_filter_matches
from fleetgen.operators.rollup import (
    IS_OWNED,
    compute_control_totals,
    filter_owned_days,
    aggregate_plant_days,
    registered,
    select_sold_plants,
)


class RegistryError(ValueError):
    """Raised when the registry does not uniquely identify its plants."""


def validate_registry(
    plants: DataFrame, unique: Sequence[str] = ("plant_id", "plant_name")
) -> None:
    """Raise ``RegistryError`` if any of the ``unique`` columns contains duplicate values.

    A duplicate id would double-count output in every report. A duplicate name does not affect
    totals, but leaves readers unable to tell two plants apart.
    """
    keys = plants.selectExpr(*(f"string({column}) AS {column}" for column in unique))
    counts = (
        keys.unpivot([], list(unique), "key", "value").groupBy("key", "value").count()
    )
    if duplicate := counts.filter("count > 1").first():
        key, value, n_rows = duplicate
        raise RegistryError(f"The registry has {n_rows} rows with {key} {value!r}.")


def find_unregistered_ids(
    readings: DataFrame, feed_rows: DataFrame, plants: DataFrame, id_changes: DataFrame
) -> DataFrame:
    """Find ids in the history or feed that are missing from the registry, and flag retired ones."""
    stored_totals = compute_control_totals(readings).selectExpr(
        "plant_id",
        "n_rows AS n_stored",
        "production_mwh AS stored_mwh",
        "first_date",
        "last_date",
    )
    delivered_counts = (
        feed_rows.select(plant_id_in_name("power_plant_name").alias("plant_id"))
        .groupBy("plant_id")
        .agg(count("plant_id").alias("n_delivered"))
        .filter("n_delivered > 0")
    )
    retired_ids = id_changes.selectExpr(
        "old_plant_id AS plant_id", "true AS is_retired"
    )
    return (
        stored_totals.join(delivered_counts, "plant_id", "full")
        .join(plants, "plant_id", "left_anti")
        .join(retired_ids, "plant_id", "left")
        .fillna({"n_stored": 0, "stored_mwh": 0, "n_delivered": 0, "is_retired": False})
    )


def summarize_market_names(feed_rows: DataFrame, plants: DataFrame) -> DataFrame:
    """List each plant name in the market feed with its id, registry name and date range.

    Names with no parseable id have a null ``plant_id`` and cause their day to be rejected.
    """
    names = feed_rows.groupBy("power_plant_name").agg(
        F.min("request_date").alias("first_date"),
        F.max("request_date").alias("last_date"),
        count("*").alias("n_rows"),
    )
    names_with_ids = names.withColumn("plant_id", plant_id_in_name("power_plant_name"))
    return names_with_ids.join(plants, "plant_id", "left").select(
        "plant_id",
        "power_plant_name",
        "plant_name",
        "first_date",
        "last_date",
        "n_rows",
    )


def summarize_ownership_cutoff(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Summarize the readings included and excluded by each sold plant's ownership cutoff."""
    sold_plants = select_sold_plants(plants)
    return (
        sold_plants.join(
            aggregate_plant_days(
                bloom_filter_matches(readings, sold_plants, ["plant_id"])
            ),
            "plant_id",
            "left",
        )
        .groupBy("plant_id", "owned_to")
        .agg(
            expr(f"sum(IF({IS_OWNED}, n_rows, 0)) AS n_kept"),
            expr(f"sum(IF({IS_OWNED}, production_mwh, 0)) AS kept_mwh"),
            expr(f"sum(IF(NOT {IS_OWNED}, n_rows, 0)) AS n_cut"),
            expr(f"sum(IF(NOT {IS_OWNED}, production_mwh, 0)) AS cut_mwh"),
            expr(f"max(IF(NOT {IS_OWNED}, local_date, NULL)) AS last_cut_date"),
        )
    )


def _resolve_id_chains(id_changes: DataFrame) -> DataFrame:
    return resolve_chains(
        id_changes.selectExpr("old_plant_id AS node", "new_plant_id AS successor")
    )


def resolve_retired_ids(id_changes: DataFrame, plants: DataFrame) -> DataFrame:
    """Resolve each retired id to its current id, classified as registered, unregistered or loop."""
    chains = _resolve_id_chains(id_changes).join(
        plants, expr("chain_end = plant_id"), "left"
    )
    return chains.selectExpr(
        "node AS old_plant_id",
        "chain_end AS final_plant_id",
        "int(n_steps) AS n_changes",
        """CASE
            WHEN chain_end IS NULL THEN 'loop'
            WHEN plant_id IS NULL THEN 'unregistered'
            ELSE 'registered'
        END AS outcome""",
    )


def map_credited_ids(plants: DataFrame, id_changes: DataFrame) -> DataFrame:
    """Map current and retired ids to the registered plant (``credited_id``) they resolve to.

    The remaining columns are the credited plant's registry attributes.
    """
    retired_ids = _resolve_id_chains(id_changes).selectExpr(
        "node AS plant_id", "chain_end AS credited_id"
    )
    current_ids = plants.join(retired_ids, "plant_id", "left_anti").select(
        "plant_id", "plant_id"
    )
    return retired_ids.union(current_ids).join(
        plants.withColumnRenamed("plant_id", "credited_id"), "credited_id"
    )


def restate_annual_output(
    readings: DataFrame, plants: DataFrame, id_changes: DataFrame
) -> DataFrame:
    """Compute annual output, crediting retired ids' readings to the current registered plant."""
    annual_by_id = (
        filter_owned_days(
            aggregate_plant_days(readings),
            map_credited_ids(plants, id_changes),
            "credited_id",
        )
        .groupBy("credited_id", "plant_id", year("local_date").alias("year"))
        .agg(F.sum("production_mwh").alias("mwh"))
    )
    restated = annual_by_id.groupBy("credited_id", "year").agg(
        expr("int(count(*)) AS n_ids"),
        expr("sum(mwh) AS production_mwh"),
        expr("sum(IF(plant_id != credited_id, mwh, 0)) AS recovered_mwh"),
    )
    return restated.withColumnRenamed("credited_id", "plant_id")


def resolve_root_plants(plants: DataFrame) -> DataFrame:
    """Add ``root_plant_id`` by following parent links. Plants that lead to a cycle are dropped."""
    parent_links = plants.selectExpr("plant_id AS node", "parent_plant_id AS successor")
    valid_links = parent_links.join(
        plants.selectExpr("plant_id AS successor"), "successor", "left_semi"
    )
    return (
        plants.join(resolve_chains(valid_links), expr("plant_id = node"), "left")
        .selectExpr(
            *plants.columns, "IF(node IS NULL, plant_id, chain_end) AS root_plant_id"
        )
        .filter("root_plant_id IS NOT NULL")
    )


def aggregate_complex_annual(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Aggregate annual GWh and known capacity per root plant, including all its sub-units."""
    members = resolve_root_plants(plants)
    complex_stats = members.groupBy("root_plant_id").agg(
        expr("count(*) AS n_members"),
        expr("count_if(capacity_mw IS NULL) AS n_unrated"),
        expr("sum(capacity_mw) AS known_mw"),
    )
    annual_output = (
        registered(monthly, members, "root_plant_id")
        .groupBy("root_plant_id", "year")
        .agg(to_rounded_gwh("sum(production_mwh)").alias("gwh"))
    )
    return annual_output.join(complex_stats, "root_plant_id")
