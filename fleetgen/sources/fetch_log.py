"""Persistent log of dates with fetch problems."""

from pyspark.sql import DataFrame, SparkSession

from fleetgen.frames import create_literal_df
from fleetgen.schemas import FETCH_LOG_SCHEMA
from fleetgen.sources.csv_files import read_csv, write_csv
from fleetgen.sources.editions import SnapshotStore


class FetchLog:
    """A human-readable CSV log with at most one entry per calendar day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._editions = SnapshotStore(spark, root)

    def _csv_folder(self, snapshot_id: str) -> str:
        return f"{self._editions.folder(snapshot_id)}/csv"

    def exists(self) -> bool:
        return self._editions.current() is not None

    def read(self) -> DataFrame:
        """Return the current entries, or an empty DataFrame if the log does not exist."""
        snapshot = self._editions.current()
        if snapshot is None:
            return create_literal_df(self.spark, [], FETCH_LOG_SCHEMA)
        return read_csv(self.spark, self._csv_folder(snapshot.name), FETCH_LOG_SCHEMA)

    def write(self, entries: DataFrame) -> None:
        """Overwrite the log as a single file sorted by date. One entry per day keeps it small."""
        draft_id = self._editions.draft()
        sorted_df = (
            entries.select(*FETCH_LOG_SCHEMA.names)
            .repartition(1)
            .sortWithinPartitions("local_date")
        )
        write_csv(sorted_df, self._csv_folder(draft_id))
        self._editions.publish(draft_id, {})
