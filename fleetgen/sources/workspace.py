"""The layout of an output directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetgen.session import new_work_dir
from fleetgen.sources.dataset import Dataset
from fleetgen.sources.fetch_log import FetchLog
from fleetgen.sources.history import History, Origin, with_origin
from fleetgen.sources.reports import ReportSet


@dataclass(frozen=True)
class Workspace:
    """All data that jobs persist between runs. ``report_format`` is ``parquet`` or ``csv``."""

    spark: SparkSession
    folder: str
    report_format: str = "parquet"
    history_by_day: bool = False

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> "Workspace":
        """Return the workspace in ``folder``, or a new one in the session's shared directory."""
        return cls(spark, folder or new_work_dir(spark))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def history(self) -> History:
        return History(self.spark, self.path("history"), self.history_by_day)

    @property
    def log(self) -> FetchLog:
        return FetchLog(self.spark, self.path("fetch_log"))

    @property
    def reports(self) -> ReportSet:
        return self.report_set("reports")

    @property
    def dashboard(self) -> ReportSet:
        return self.report_set("dashboard")

    @property
    def quarantine(self) -> ReportSet:
        return self.report_set("quarantine")

    @property
    def curated(self) -> ReportSet:
        return self.report_set("curated", "parquet")

    def report_set(self, name: str, file_format: str | None = None) -> ReportSet:
        return ReportSet(self.spark, self.path(name), file_format or self.report_format)

    def open_history(self, dataset: Dataset, copy: bool = False) -> History:
        """Return the history table, initializing it from the dataset's readings if it is new.

        Parquet readings are referenced in place unless ``copy`` is set.
        """
        history = self.history
        if not history.exists() and dataset.has("readings"):
            if not copy and (path := dataset.parquet_path("readings")):
                history.open_with(path)
            else:
                history.append(with_origin(dataset.readings, Origin.OPENING))
        return history

    def open_log(self, dataset: Dataset) -> FetchLog:
        """Return the fetch log, initializing it from the dataset's entries if it is new."""
        log = self.log
        if not log.exists() and dataset.has("fetch_log"):
            log.write(dataset.fetch_log)
        return log

    def as_kept(self, dataset: Dataset) -> Dataset:
        """Return the dataset with any persisted history and fetch log in place of its own."""
        stores = {"readings": self.history, "fetch_log": self.log}
        return dataset.with_tables(
            **{name: s.read() for name, s in stores.items() if s.exists()}
        )
