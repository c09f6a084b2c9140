"""A partitioned Parquet table with atomic commits.

Each commit writes only the affected partitions to a new snapshot. The snapshot's manifest maps
each partition to the snapshots that contain its files, and stores the writing job's progress. Data
and progress therefore become visible together, so a restarted job resumes exactly where it stopped.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgen.frames import create_literal_df
from fleetgen.session import materialize, with_concurrent_writers
from fleetgen.sources import files
from fleetgen.sources.editions import SnapshotStore

UNPARTITIONED = "'all'"

_PARTITION_COLUMN = "part"


class Table:
    """A table with the given ``schema``, stored under ``root``. A missing directory reads as empty.

    ``partition_expr`` is a SQL expression for each row's partition value. It must have low
    cardinality (e.g. calendar months), and its values must be safe to use in directory names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_expr: str = UNPARTITIONED,
    ):
        self.spark = spark
        self.schema = schema
        self._partition = partition_expr
        self._editions = SnapshotStore(spark, root)

    def exists(self) -> bool:
        return self._editions.current() is not None

    @property
    def version(self) -> int:
        """The table version, which increases with every commit."""
        snapshot = self._editions.current()
        return int(snapshot.name) if snapshot else 0

    @property
    def progress(self) -> dict:
        """The progress metadata that jobs recorded with their commits."""
        return self._manifest()["progress"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions. Later commits do not affect the returned DataFrame."""
        return self._scan(partitions, after=0)

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows that were added or rewritten after ``version``."""
        return self._scan(None, after=version)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``df``."""
        partitions_df = self._with_partition(df).select(_PARTITION_COLUMN).distinct()
        return sorted(
            name
            for (name,) in partitions_df.selectExpr(
                f"string({_PARTITION_COLUMN})"
            ).collect()
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition value before a write. Large partitions are split by size."""
        return (
            self._with_partition(df)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a draft snapshot, invisible until committed, and return its id."""
        draft_id = self._editions.draft()
        typed_df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )
        self._with_partition(typed_df).write.partitionBy(_PARTITION_COLUMN).parquet(
            self._rows_folder(draft_id)
        )
        return draft_id

    def commit(
        self,
        draft_id: str | None = None,
        *,
        replacing: Collection[str] = (),
        **progress,
    ) -> None:
        """Atomically drop the partitions in ``replacing``, publish a draft and record progress."""
        draft_id = draft_id or self._editions.draft()
        manifest = self._manifest()
        for partition in replacing:
            manifest["partitions"].pop(partition, None)
        for partition in self._partitions_in(draft_id):
            manifest["partitions"].setdefault(partition, []).append(draft_id)
        manifest["progress"].update(progress)
        self._editions.publish(draft_id, manifest)

    def attach(self, draft_id: str, name: str, df: DataFrame) -> dict[str, str]:
        """Write an auxiliary table to a draft. Commit the returned progress to publish it."""
        path = f"{self._editions.folder(draft_id)}/{name}"
        df.write.parquet(path)
        return {name: draft_id}

    def attachment(self, name: str, schema: StructType) -> DataFrame:
        """Read the named auxiliary table, or return an empty DataFrame if none was committed."""
        if snapshot_id := self.progress.get(name):
            path = f"{self._editions.folder(snapshot_id)}/{name}"
            return self.spark.read.schema(schema).parquet(path)
        return create_literal_df(self.spark, [], schema)

    def append(self, df: DataFrame) -> None:
        self.commit(self.stage(with_concurrent_writers(df)))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Replace stored rows that match ``updates_df`` on non-null ``keys``; insert new ones."""
        updates_df = materialize(updates_df.select(*self.schema.names))
        if affected_partitions := self.partitions_of(updates_df):
            unchanged_df = self.read(affected_partitions).join(
                updates_df, list(keys), "left_anti"
            )
            self.commit(
                self.stage(self.clustered(unchanged_df.unionByName(updates_df))),
                replacing=affected_partitions,
            )

    def superseded_folders(self) -> list[str]:
        """List older snapshots' unreferenced partition paths, for a retention job to expire."""
        snapshot = self._editions.current()
        if snapshot is None:
            return []
        active_partitions = snapshot.manifest["partitions"]
        return [
            self._partition_folder(snapshot_id, partition)
            for snapshot_id in self._editions.names()
            if int(snapshot_id) < int(snapshot.name)
            for partition in self._partitions_in(snapshot_id)
            if snapshot_id not in active_partitions.get(partition, ())
        ]

    def _scan(self, partitions: Collection[str] | None, after: int) -> DataFrame:
        paths = [
            self._partition_folder(snapshot_id, partition)
            for partition, snapshot_ids in self._manifest()["partitions"].items()
            if partitions is None or partition in partitions
            for snapshot_id in snapshot_ids
            if int(snapshot_id) > after
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _manifest(self) -> dict:
        snapshot = self._editions.current()
        return snapshot.manifest if snapshot else {"partitions": {}, "progress": {}}

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self._partition} AS {_PARTITION_COLUMN}")

    def _rows_folder(self, snapshot_id: str) -> str:
        return f"{self._editions.folder(snapshot_id)}/rows"

    def _partition_folder(self, snapshot_id: str, partition: str) -> str:
        return f"{self._rows_folder(snapshot_id)}/{_PARTITION_COLUMN}={partition}"

    def _partitions_in(self, snapshot_id: str) -> list[str]:
        names = files.list_dir(self.spark, self._rows_folder(snapshot_id))
        return [
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
