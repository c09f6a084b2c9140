"""Published report tables. All reports in a set are replaced together, atomically."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgen.session import run_concurrently, new_work_dir
from fleetgen.sources.csv_files import read_csv, write_csv
from fleetgen.sources.editions import SnapshotStore

FILE_FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class Report:
    """A report's sorted rows and its one-line description (``about``) for the report guide.

    ``headings`` selects the columns to write and maps them to their display names.
    """

    rows: DataFrame
    about: str
    headings: Mapping[str, str] | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.headings or self.rows.columns)

    def titled(self) -> DataFrame:
        if not self.headings:
            return self.rows
        return self.rows.select(*self.headings).toDF(*self.headings.values())


class ReportSet:
    """Reports that are published together under ``<root>/<snapshot>/<report name>/``."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"Unknown report format {file_format!r}; use one of {FILE_FORMATS}."
            )
        self.spark = spark
        self._file_format = file_format
        self._editions = SnapshotStore(spark, root)

    def publish(self, builders: Mapping[str, Callable[[], Report]]) -> None:
        """Build and write the named reports concurrently, then publish them atomically."""
        draft_id = self._editions.draft()
        write_tasks = [
            partial(self._write, builder, f"{self._editions.folder(draft_id)}/{name}")
            for name, builder in builders.items()
        ]
        report_metadata = dict(
            zip(builders, run_concurrently(self.spark, write_tasks), strict=True)
        )
        self._editions.publish(
            draft_id, {"format": self._file_format, "reports": report_metadata}
        )

    def guide(self) -> dict[str, str]:
        """Return the description of each report in the current snapshot, keyed by name."""
        snapshot = self._editions.current()
        reports = snapshot.manifest["reports"] if snapshot else {}
        return {name: metadata["about"] for name, metadata in reports.items()}

    def folder(self, name: str) -> str:
        """Return a report's directory in the current snapshot."""
        return self._locate(name)[0]

    def read(self, name: str) -> DataFrame:
        """Read a report from the current snapshot, restoring its original column names."""
        path, manifest = self._locate(name)
        metadata = manifest["reports"][name]
        schema = StructType.fromJson(metadata["schema"])
        spark = self._session_for(schema.names)
        if manifest["format"] == "csv":
            return read_csv(spark, path, schema).toDF(*metadata["columns"])
        return spark.read.schema(schema).parquet(path).toDF(*metadata["columns"])

    def _write(self, builder: Callable[[], Report], path: str) -> dict:
        report = builder()
        output_df = report.titled()
        if (spark := self._session_for(output_df.columns)) is not self.spark:
            staging_path = new_work_dir(self.spark)
            output_df.toDF(*map(str, range(len(output_df.columns)))).write.parquet(
                staging_path
            )
            sort_cols = ["_metadata.file_name", "_metadata.row_index"]
            output_df = (
                spark.read.parquet(staging_path)
                .orderBy(*sort_cols)
                .toDF(*output_df.columns)
            )
        if self._file_format == "csv":
            write_csv(output_df, path)
        else:
            output_df.write.parquet(path)
        schema = output_df.schema.jsonValue()
        return {"about": report.about, "columns": report.columns, "schema": schema}

    def _session_for(self, column_names: list[str]) -> SparkSession:
        """Return the caller's session, or a case-sensitive one if any names differ only in case."""
        if len({name.lower() for name in column_names}) == len(column_names):
            return self.spark
        spark = self.spark.newSession()
        spark.conf.set("spark.sql.caseSensitive", "true")
        return spark

    def _locate(self, name: str) -> tuple[str, dict]:
        snapshot = self._editions.current()
        if snapshot is None or name not in snapshot.manifest["reports"]:
            raise FileNotFoundError(
                f"No report {name!r} is published in {self._editions.root}"
            )
        return f"{self._editions.folder(snapshot.name)}/{name}", snapshot.manifest
