"""File system operations that DataFrame readers and writers do not provide.

They use the session's Hadoop configuration, so they work with any storage that Spark can read.
"""

import json
import uuid

from pyspark.sql import SparkSession

# By default, file streams skip files more than a week older than the newest one (maxFileAge).
UNLIMITED_FILE_AGE = "36500d"

# Writer options for large text tables. Gzip is not splittable, so each file is kept small.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that later runs resolve it to the same location."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)
