"""Queries that map readings to plants and find mismatches between the registry and meter data."""

from pyspark.sql import DataFrame, SparkSession

from fleetgen.frames import cast_decimals_to_double
from fleetgen.operators import name_matching, overlaps, registry
from fleetgen.operators.rollup import plant_months
from fleetgen.sources.dataset import Dataset, Source


def unregistered_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Find IDs missing from the registry, whose output is excluded from plant and fuel reports."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        registry.find_unregistered_ids(
            dataset.readings,
            dataset.feed_rows,
            dataset.plants,
            dataset.plant_id_changes,
        )
    )


def market_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """List the names the market has reported for each ID, to detect renamed plants."""
    dataset = Dataset.of(spark, source)
    return registry.summarize_market_names(dataset.feed_rows, dataset.plants)


def match_market_names(spark: SparkSession, source: Source) -> DataFrame:
    """Match market names to the registry by token similarity, to verify and look up plant IDs."""
    dataset = Dataset.of(spark, source)
    return name_matching.match_names(dataset.feed_rows, dataset.plants)


def ownership_cut_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the output included and excluded by the ownership cutoff for each sold plant."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        registry.summarize_ownership_cutoff(dataset.readings, dataset.plants)
    )


def resolve_retired_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve retired IDs to their current successors, flagging cycles and unregistered IDs."""
    dataset = Dataset.of(spark, source)
    return registry.resolve_retired_ids(dataset.plant_id_changes, dataset.plants)


def restated_plant_annual(spark: SparkSession, source: Source) -> DataFrame:
    """Return annual output with retired IDs mapped to current plants, and the amount recovered."""
    dataset = Dataset.of(spark, source)
    return cast_decimals_to_double(
        registry.restate_annual_output(
            dataset.readings, dataset.plants, dataset.plant_id_changes
        )
    )


def complex_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate annual output per complex: a root plant and its sub-units at any depth."""
    dataset = Dataset.of(spark, source)
    monthly_df = plant_months(dataset.readings, dataset.plants)
    return cast_decimals_to_double(
        registry.aggregate_complex_annual(monthly_df, dataset.plants)
    )


def mirrored_plant_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of IDs that report the same hourly series and therefore double-count output."""
    return cast_decimals_to_double(
        overlaps.find_mirrored_pairs(Dataset.of(spark, source).readings)
    )


def mirrored_meters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ID that duplicates a lower ID's meter, with the double-counted output."""
    return cast_decimals_to_double(
        overlaps.mirrored_meters(Dataset.of(spark, source).readings)
    )


def overlap_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group IDs that share a meter, directly or transitively, so they can be reviewed together."""
    return overlaps.overlap_groups(Dataset.of(spark, source).readings)
