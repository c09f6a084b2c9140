"""Report tables for analysts. ``monthly`` is always the result of ``rollup.plant_months``."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    format_string,
    lit,
    map_from_arrays,
    row_number,
)

from fleetgen.frames import create_literal_df
from fleetgen.functions.energy import to_gwh
from fleetgen.operators.backlog import format_status_summary
from fleetgen.operators.completeness import (
    summarize_completeness,
    collect_day_counts,
    count_rows_per_day,
)
from fleetgen.operators.ranking import with_global_row_number
from fleetgen.operators.rollup import (
    PLANT_ATTRIBUTES,
    registered,
    with_plant_attributes,
)
from fleetgen.schemas import LONG, READINGS_SCHEMA, STRING, record
from fleetgen.settings import DEFAULT_COMPLETENESS_RULE, CompletenessRule, RunCalendar

RAW_SAMPLE_ROWS = 50_000

METADATA_SCHEMA = record(field_name=STRING, field_value=STRING)

# Reading counts keyed by yyyy-MM-dd date.
DayCounts = Mapping[str, int]


def fleet_monthly(monthly: DataFrame) -> DataFrame:
    """Sum the output of all ids per month. The unpartitioned window has only one row per month."""
    totals = monthly.groupBy("period").agg(
        F.sum("production_mwh").alias("production_mwh")
    )
    return totals.selectExpr("*", "row_number() OVER (ORDER BY period) AS row_no")


def aggregate_fuel_monthly(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Sum registered plants' output per month and fuel type.

    The unpartitioned window runs only over the aggregated totals.
    """
    totals = (
        registered(monthly, plants, "fuel_type")
        .groupBy("period", "fuel_type")
        .agg(F.sum("production_mwh").alias("production_mwh"))
    )
    return totals.selectExpr(
        "*", "row_number() OVER (ORDER BY period, fuel_type) AS row_no"
    )


def by_plant(monthly: DataFrame, plants: DataFrame, numbered: bool = True) -> DataFrame:
    """Return plant-months with plant attributes, sorted by month and plant name.

    Adds ``row_no`` if ``numbered`` is true.
    """
    enriched = with_plant_attributes(monthly, plants)
    report = enriched.select("period", "plant_id", *PLANT_ATTRIBUTES, "production_mwh")
    order_by = ["period", asc_nulls_last("plant_name"), "plant_id"]
    return (
        with_global_row_number(report, order_by, "row_no")
        if numbered
        else report.orderBy(*order_by)
    )


def build_pivot_cells(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Build the zero-filled month-by-plant matrix in long format, which scales to any fleet size.

    Each plant's monthly output is collected into a map and looked up for every period, so filling
    the gaps needs no join.
    """
    plant_series = (
        registered(monthly, plants, "plant_name")
        .groupBy("plant_id", "plant_name")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(period, production_mwh))) AS by_period"
            )
        )
    )
    numbered_series = with_global_row_number(
        plant_series, ["plant_name", "plant_id"], "column_no"
    )
    periods = (
        numbered_series.selectExpr("explode(by_period)")
        .agg(collect_set("key"))
        .scalar()
    )
    cells = numbered_series.withColumn("periods", periods).withColumn(
        "period", explode_outer("periods")
    )
    return cells.selectExpr(
        "period",
        "plant_name",
        "int(column_no) AS column_no",
        "zeroifnull(by_period[period]) AS production_mwh",
    )


def wide_pivot(
    monthly: DataFrame, plants: DataFrame, plant_names: Sequence[str]
) -> DataFrame:
    """Pivot to one row per month and one column per name in ``plant_names``, filling gaps with 0.

    Plant names are used verbatim as column names, even if they differ only in case.
    """
    unique_names = list(dict.fromkeys(plant_names))
    # Pivot on positions so that dots, quotes and case in names do not affect column resolution.
    position = array_position(
        lit(unique_names).cast("array<string>"), col("plant_name")
    )
    pivoted = (
        registered(monthly, plants, "plant_name")
        .withColumn("position", position)
        .groupBy("period")
        .pivot("position", list(range(1, len(unique_names) + 1)))
        .agg(F.sum("production_mwh"))
    )
    return pivoted.fillna(0).orderBy("period").toDF("period", *unique_names)


def _prune_to_earliest_rows(
    readings: DataFrame, day_counts: DayCounts, row_limit: int
) -> DataFrame:
    """Filter out readings after the day that contains the ``row_limit``-th earliest row.

    If that day alone has more than ``row_limit`` rows, apply an hour cutoff as well.
    """

    def find_cutoff(counts: Iterable[tuple], n_rows: int) -> tuple:
        """Return the key where the running count reaches ``n_rows`` and the rows needed from it."""
        for key, count in counts:
            if count >= n_rows:
                return key, n_rows
            n_rows -= count
        return None, n_rows

    cutoff_day, n_needed = find_cutoff(sorted(day_counts.items()), row_limit)
    if cutoff_day is None:
        return readings
    pruned = readings.filter(f"local_date <= DATE '{cutoff_day}'")
    if day_counts[cutoff_day] <= row_limit:
        return pruned
    cutoff_day_rows = pruned.filter(
        f"local_date = DATE '{cutoff_day}' AND local_hour IS NOT NULL"
    )
    cutoff_hour, _ = find_cutoff(
        sorted(cutoff_day_rows.groupBy("local_hour").count().collect()), n_needed
    )
    return (
        pruned
        if cutoff_hour is None
        else pruned.filter(
            f"local_date < DATE '{cutoff_day}' OR local_hour <= {cutoff_hour}"
        )
    )


def raw_sample(
    readings: DataFrame,
    plants: DataFrame,
    n_rows: int = RAW_SAMPLE_ROWS,
    day_counts: DayCounts | None = None,
) -> DataFrame:
    """Return the earliest ``n_rows`` readings with their plant name, regardless of ownership.

    A plain top-n would send ``n_rows`` from every input partition to one task. Instead, a cutoff
    is derived from ``day_counts`` (computed if not provided) so the scan skips all later rows.
    """
    order_by = [asc_nulls_last(column) for column in READINGS_SCHEMA.names]
    earliest = _prune_to_earliest_rows(
        readings, day_counts or collect_day_counts(readings), n_rows
    )
    sample = earliest.orderBy(*order_by).limit(n_rows)
    enriched = sample.join(plants.select("plant_id", "plant_name"), "plant_id", "left")
    return enriched.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"),
        "local_date",
        "local_hour",
        "plant_name",
        "plant_id",
        "production_mwh",
    )


def build_dataset_metadata(
    readings: DataFrame,
    plants: DataFrame,
    fetch_log: DataFrame,
    calendar: RunCalendar,
    notes: Sequence[tuple[str, str]] = (),
    rule: CompletenessRule = DEFAULT_COMPLETENESS_RULE,
    day_counts: DayCounts | None = None,
) -> DataFrame:
    """Build key-value rows for pull date, coverage, completeness and fetch issues, plus ``notes``.

    If ``day_counts`` is provided, ``readings`` is not scanned.
    """
    rows_per_day = count_rows_per_day(readings)
    if day_counts is not None:
        rows_per_day = create_literal_df(
            readings.sparkSession, zip(day_counts.values()), record(n_rows=LONG)
        )
    threshold = f"{(rule.threshold * 100).normalize():f}%"
    complete_pct = expr("IF(n_days > 0, string(complete_pct), '0')")
    fields = {
        "Date Pulled": lit(calendar.as_of.isoformat()),
        "Coverage End": expr(
            f"date_format(DATE '{calendar.last_day}', 'dd MMMM yyyy')"
        ),
        "Total days fetched": expr("string(n_days)"),
        "Expected rows/day": format_string(
            f"%d ({rule.rows_per_plant}h x %d plants)", "expected_rows", "n_plants"
        ),
        f"Complete days (>={threshold})": format_string(
            "%d / %d  (%s%%)", "n_complete", "n_days", complete_pct
        ),
        f"Partial days (<{threshold})": expr("string(n_partial)"),
        "Non-OK fetch results": col("problems"),
    }
    entries = map_from_arrays(lit(list(fields)), array(*fields.values()))
    metadata = (
        summarize_completeness(rows_per_day, plants, rule)
        .withColumn("problems", format_status_summary(fetch_log))
        .select(explode(entries).alias(*METADATA_SCHEMA.names))
    )
    return (
        metadata.union(create_literal_df(readings.sparkSession, notes, METADATA_SCHEMA))
        if notes
        else metadata
    )


def summarize_run(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Return a one-row sanity check: registered plants with output, months, and GWh of all ids."""
    registry = plants.selectExpr("plant_id", "plant_id AS registered_id")
    return monthly.join(registry, "plant_id", "left").agg(
        expr("count(DISTINCT registered_id) AS n_plants"),
        expr("count(DISTINCT period) AS n_months"),
        to_gwh("zeroifnull(sum(production_mwh))").alias("total_gwh"),
    )
