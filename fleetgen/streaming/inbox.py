"""A Parquet file source for streaming queries, with support for replaying a stored table."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgen.session import with_concurrent_writers
from fleetgen.sources import files


@dataclass(frozen=True)
class Inbox:
    """A recursive file source over ``folder``. ``max_batch_bytes`` is a soft limit per batch."""

    spark: SparkSession
    folder: str
    schema: StructType
    max_batch_bytes: int = 64 * 1024**3

    def stream(self) -> DataFrame:
        files.make_dir(self.spark, self.folder)
        reader = self.spark.readStream.schema(self.schema).options(
            maxBytesPerTrigger=self.max_batch_bytes, maxFileAge=files.UNLIMITED_FILE_AGE
        )
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def replay(self, df: DataFrame, partition_col: Column) -> Iterator[DataFrame]:
        """Replay ``df`` one ``partition_col`` value at a time, yielding the stream after each.

        This backfills a new stream from stored data. The rows are written once to a staging
        directory next to the inbox, and each partition is then moved in with a single rename.
        """
        replay_id = uuid.uuid4().hex
        staging_path = f"{self.folder}-replay-{replay_id}"
        replay_df = df.select(*self.schema.names, partition_col.alias("wave"))
        with_concurrent_writers(replay_df).write.partitionBy("wave").parquet(
            staging_path
        )
        partition_dirs = [
            name
            for name in files.list_dir(self.spark, staging_path)
            if name.startswith("wave=")
        ]
        for index, name in enumerate(partition_dirs):
            files.move(
                self.spark,
                f"{staging_path}/{name}",
                f"{self.folder}/{replay_id}-{index}",
            )
            yield self.stream()
