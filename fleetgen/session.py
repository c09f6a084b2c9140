"""Spark session setup and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARQUET_WRITERS = 16

# Defaults based on the characteristics of the data, suitable for any session that reads it.
RUNTIME_DEFAULTS = {
    # Readings compress to about two bytes per row, so 256 KB is enough to justify a task.
    "spark.sql.files.openCostInBytes": "256k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task's rows span few days or months, so it can write those partitions without sorting first.
    MAX_WRITERS_SETTING: str(MAX_PARQUET_WRITERS),
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run consists of many short queries that share most of their stages. These three settings let
    # them reuse generated code and skip the JVM call that records each column operation's call site.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. ``master`` defaults to the ``spark-submit`` value.

    The tuning only affects performance: every job gives the same result in any other session.
    """
    builder = SparkSession.builder.appName("fleetgen")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply ``RUNTIME_DEFAULTS`` without overriding values already set on the session.

    In local mode, shuffles also default to one partition per core. Streaming queries never
    coalesce partitions and would otherwise keep 200 tiny state stores.
    """
    defaults = dict(RUNTIME_DEFAULTS)
    if _is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="fleetgen-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/fleetgen-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet: far smaller than a checkpoint, but not cleaned up."""
    work_dir = new_work_dir(df.sparkSession)
    df.write.parquet(work_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(work_dir)


def with_concurrent_writers(
    rows: DataFrame, max_writers: int = MAX_PARQUET_WRITERS
) -> DataFrame:
    """Prepare ``rows`` for a partitioned write with up to ``max_writers`` open files per task.

    By default a task first sorts all of its rows by partition, spilling if they exceed its
    memory. With concurrent writers it sorts only the rows remaining once the limit is reached.
    This is a session setting, so the rows are bound to a copy of the caller's session, leaving the
    original unchanged. The caller's query listeners and observations do not see that write.
    """
    spark = rows.sparkSession
    if int(spark.conf.get(MAX_WRITERS_SETTING)) >= max_writers:
        return rows
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            write_session.conf.set(key, value)
    write_session.conf.set(MAX_WRITERS_SETTING, max_writers)
    view_name = f"fleetgen_{uuid.uuid4().hex}"
    # Add a no-op filter, because dropping a view of the DataFrame itself would also uncache it.
    rows.filter("true").createGlobalTempView(view_name)
    try:
        return write_session.table(
            f"{write_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        write_session.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently. Useful when each is too small to saturate the cluster.

    Each step inherits the caller's job group. All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
