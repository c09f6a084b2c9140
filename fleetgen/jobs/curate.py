"""Publish a curated hourly table for analysis without modifying the history."""

from pyspark.sql import DataFrame

from fleetgen.operators.curation import CurationResult, curate
from fleetgen.operators.registry import validate_registry
from fleetgen.sources.reports import Report, ReportSet


def publish_curated(
    target: ReportSet, readings: DataFrame, plants: DataFrame, id_changes: DataFrame
) -> CurationResult:
    """Publish the curated and quarantine tables as one snapshot and return the stored tables."""
    validate_registry(plants, unique=["plant_id"])
    curated, quarantine = curate(readings, plants, id_changes)
    target.publish(
        {
            "hours": lambda: Report(
                curated, "Each usable plant-hour, with retired ids credited."
            ),
            "quarantine": lambda: Report(
                quarantine, "Every other reading, with the reason."
            ),
        }
    )
    return CurationResult(target.read("hours"), target.read("quarantine"))
