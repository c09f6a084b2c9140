"""Atomic replacement of stored data using versioned snapshots.

Overwriting a directory deletes the old files before the new ones are complete, so a failure
mid-write loses data. Instead, every write goes to a new numbered snapshot directory, and a
manifest written last commits it as the current snapshot::

    reports/000001/_manifest.json   superseded
    reports/000002/_manifest.json   current
    reports/000003/                 uncommitted draft; ignored by readers

Each root supports one writer at a time. Nothing is deleted, so concurrent readers are unaffected.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetgen.sources import files

_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Snapshot:
    name: str
    manifest: dict


class SnapshotStore:
    """Manages the numbered snapshots under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names(self) -> list[str]:
        """List the names of all snapshots, including drafts, oldest first."""
        return sorted(
            filter(str.isdecimal, files.list_dir(self.spark, self.root)), key=int
        )

    def current(self) -> Snapshot | None:
        """Return the latest published snapshot, or None if there is none."""
        for name in reversed(self.names()):
            manifest_path = f"{self.folder(name)}/{_MANIFEST}"
            if files.exists(self.spark, manifest_path):
                return Snapshot(name, files.read_json(self.spark, manifest_path))
        return None

    def draft(self) -> str:
        """Reserve the next snapshot's directory and return its name."""
        name = f"{max(map(int, self.names()), default=0) + 1:06d}"
        files.make_dir(self.spark, self.folder(name))
        return name

    def publish(self, name: str, manifest: dict) -> None:
        """Commit a draft as the current snapshot. Fails if another job has started a newer one."""
        if name != self.names()[-1]:
            raise RuntimeError(
                f"Another job has written to {self.root} since draft {name} began."
            )
        files.write_json(self.spark, f"{self.folder(name)}/{_MANIFEST}", manifest)
