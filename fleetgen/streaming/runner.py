"""Checkpointed Structured Streaming queries and the tables they maintain."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgen.session import materialize
from fleetgen.sources.table import UNPARTITIONED, Table


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> None:
    """Run a streaming query in update mode, resuming from ``checkpoint_dir``.

    ``process_batch`` receives each micro-batch's new or updated rows and its batch ID.
    By default the query processes the available data and then stops, which suits scheduled jobs.
    With a ``trigger_interval``, such as ``"5 minutes"``, it keeps running.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class LiveTable(ABC):
    """Base class for a table maintained by a streaming query.

    Data is stored in ``<base_dir>/table`` and the checkpoint in ``<base_dir>/checkpoint``.
    Subclasses define ``schema``, ``keys`` and, for large tables, ``partition``.
    """

    schema: StructType
    keys: tuple[str, ...]
    partition = UNPARTITIONED

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = Table(spark, f"{base_dir}/table", self.schema, self.partition)
        self._checkpoint = f"{base_dir}/checkpoint"

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Rows hold full values, not deltas, so replays are idempotent."""
        self.table.upsert(batch_df, self.keys)

    def follow(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Process new data since the checkpoint; keep running if ``trigger_interval`` is set."""
        run_stream(
            self.changes(stream_df), self._checkpoint, self.apply, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.table.read()


class RunningSums(LiveTable):
    """A live table whose non-key columns are running sums, incremented by each micro-batch.

    A micro-batch is a static DataFrame, so it can be aggregated before joining a large dimension
    table, and no state store is needed. The batch ID is committed with the sums, which makes
    replays idempotent.
    """

    @abstractmethod
    def sums(self, batch_df: DataFrame) -> DataFrame:
        """Return the deltas that one micro-batch adds to the table."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.progress.get("last_batch", -1):
            return
        deltas_df = materialize(self.sums(batch_df).select(*self.schema.names))
        partitions = self.table.partitions_of(deltas_df)
        aggs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        merged_df = (
            self.table.read(partitions)
            .unionByName(deltas_df)
            .groupBy(*self.keys)
            .agg(*aggs)
        )
        self.table.commit(
            self.table.stage(merged_df), replacing=partitions, last_batch=batch_id
        )
