"""Build and publish the analyst reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgen.operators import caveats, reports
from fleetgen.operators.completeness import collect_day_counts
from fleetgen.operators.reconciliation import reconcile_fleet
from fleetgen.operators.registry import validate_registry
from fleetgen.operators.rollup import PLANT_ATTRIBUTES, plant_months
from fleetgen.session import materialize, run_concurrently
from fleetgen.settings import RunCalendar
from fleetgen.sources.reports import Report, ReportSet
from fleetgen.sources.wide_csv import write_wide

# Column headers used in the published files.
HEADINGS = {
    "period": "Year-Month",
    "year": "Year",
    "local_date": "Date",
    "local_hour": "Hour",
    "plant_id": "Plant ID",
    "plant_name": "Plant Name",
    "column_no": "Column",
    "fuel_type": "Fuel Type",
    "capacity_mw": "Installed Capacity (MW)",
    "plant_location": "Location",
    "production_mwh": "Production (MWh)",
    "reported_gwh": "Annual Report (GWh)",
    "our_gwh": "This Dataset (GWh)",
    "diff_gwh": "Difference (GWh)",
    "diff_pct": "Difference (%)",
    "band": "Band",
    "field_name": "Field",
    "field_value": "Value",
}


def _build_report(description: str, df: DataFrame, **heading_overrides: str) -> Report:
    headings = HEADINGS | heading_overrides
    return Report(
        df,
        description,
        {name: headings[name] for name in df.columns if name != "row_no"},
    )


def build_by_plant_report(df: DataFrame) -> Report:
    """Build the analyst report from ``reports.by_plant``, keeping plant names and dropping IDs."""
    return _build_report(
        "Each plant's output per month, with its attributes.", df.drop("plant_id")
    )


def build_plant_list_report(plants: DataFrame) -> Report:
    registry_df = plants.select("plant_id", *PLANT_ATTRIBUTES).orderBy("plant_id")
    return _build_report(
        "The registry: every plant with its id, fuel, capacity and location.",
        registry_df,
    )


def build_wide_pivot_report(
    readings: DataFrame, plants: DataFrame, plant_names: Sequence[str]
) -> Report:
    pivot_df = reports.wide_pivot(plant_months(readings, plants), plants, plant_names)
    renamed_df = pivot_df.toDF(HEADINGS["period"], *pivot_df.columns[1:])
    return Report(
        renamed_df,
        "MWh with a row per month and a column per chosen plant, for charts.",
    )


def publish_fleet_pivot(root: str, readings: DataFrame, plants: DataFrame) -> str:
    """Publish a CSV file with one row per month and one column per plant. Return its directory."""
    cells_df = reports.build_pivot_cells(plant_months(readings, plants), plants)
    period_header_df = readings.sparkSession.range(1).selectExpr(
        "'' AS line", "0 AS column_no", f"'{HEADINGS['period']}' AS cell"
    )
    plant_headers_df = cells_df.selectExpr("''", "column_no", "plant_name").distinct()
    row_labels_df = cells_df.selectExpr("period", "0", "period AS label").distinct()
    values_df = cells_df.selectExpr("period", "column_no", "string(production_mwh)")
    return write_wide(
        period_header_df.union(plant_headers_df).union(row_labels_df).union(values_df),
        root,
    )


def publish_reports(
    target: ReportSet,
    readings: DataFrame,
    plants: DataFrame,
    annual_reports: DataFrame,
    fetch_log: DataFrame,
    calendar: RunCalendar,
    notes: Sequence[tuple[str, str]] = (),
    with_caveats: bool = False,
    summaries: tuple[DataFrame, reports.DayCounts] | None = None,
) -> None:
    """Publish all eight reports as one version. Fail before publishing on duplicate plant IDs.

    All reports except the raw sample derive from two ``summaries`` of the history: monthly totals
    per plant and daily row counts. Each costs one scan unless the caller supplies them. The
    metadata ends with ``notes`` and, if ``with_caveats`` is set, caveats derived from the data.
    """
    validate_registry(plants, unique=["plant_id"])
    summary_tasks = [
        lambda: materialize(plant_months(readings, plants)),
        lambda: collect_day_counts(readings),
    ]
    monthly_df, day_counts = summaries or run_concurrently(target.spark, summary_tasks)

    def build_metadata() -> DataFrame:
        inputs = readings, plants, fetch_log, calendar, notes
        metadata_df = reports.build_dataset_metadata(
            *inputs, day_counts=day_counts
        ).coalesce(1)
        if not with_caveats:
            return metadata_df
        data_caveats = caveats.caveats(
            min(day_counts, default=None), monthly_df, plants, annual_reports
        )
        return metadata_df.union(caveats.to_metadata_rows(data_caveats))

    builders = {
        "summary": lambda: _build_report(
            "The whole fleet's output per month.",
            reports.fleet_monthly(monthly_df).orderBy("row_no"),
            production_mwh="Total Production (MWh)",
        ),
        "by_plant": lambda: build_by_plant_report(
            reports.by_plant(monthly_df, plants, numbered=False)
        ),
        "plant_pivot": lambda: _build_report(
            "The cells of the month-by-plant matrix, with 0 where a plant has no output.",
            reports.build_pivot_cells(monthly_df, plants).orderBy(
                "period", "column_no"
            ),
        ),
        "by_fuel": lambda: _build_report(
            "Output per month and fuel.",
            reports.aggregate_fuel_monthly(monthly_df, plants).orderBy("row_no"),
        ),
        "raw_sample": lambda: _build_report(
            "The earliest hourly readings as stored, for audits.",
            reports.raw_sample(readings, plants, day_counts=day_counts).orderBy(
                "row_no"
            ),
        ),
        "validation": lambda: _build_report(
            "Metered gross against published net GWh per year and fuel.",
            reconcile_fleet(monthly_df, plants, annual_reports).orderBy(
                "year", "fuel_type"
            ),
        ),
        "metadata": lambda: _build_report(
            "Coverage, completeness and logged problems. Read this first.",
            build_metadata(),
        ),
        "plant_reference": lambda: build_plant_list_report(plants),
    }
    target.publish(builders)
