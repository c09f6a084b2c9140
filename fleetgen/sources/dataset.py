"""Access to a fleet's input tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgen import schemas
from fleetgen.frames import create_literal_df
from fleetgen.functions.calendar import is_in_days
from fleetgen.sources import files

# Supported table formats, in order of preference, with their reader options.
_READ_OPTIONS_BY_FORMAT = {
    "parquet": {},
    "csv": {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables, each stored as a file or directory named ``<name>.parquet``.

    Manually maintained tables, such as the registry, may be ``<name>.csv``, with the columns
    in schema order, or ``<name>.json``. A DataFrame in ``given`` overrides the stored table
    of the same name, so a table can also come from a catalog or a landing zone.
    """

    spark: SparkSession
    folder: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Dataset":
        return source if isinstance(source, cls) else cls(spark, str(source))

    def with_tables(self, **tables: DataFrame) -> "Dataset":
        return replace(self, given={**self.given, **tables})

    def has(self, table: str) -> bool:
        return table in self.given or self._format_of(table) is not None

    def parquet_path(self, table: str) -> str | None:
        """Return the table's path, or None if it is overridden or not stored as Parquet."""
        is_parquet = table not in self.given and self._format_of(table) == "parquet"
        return self._path(table, "parquet") if is_parquet else None

    def _path(self, table: str, file_format: str) -> str:
        return f"{self.folder}/{table}.{file_format}"

    def _format_of(self, table: str) -> str | None:
        return next(
            (
                fmt
                for fmt in _READ_OPTIONS_BY_FORMAT
                if files.exists(self.spark, self._path(table, fmt))
            ),
            None,
        )

    def _read(
        self, table: str, schema: StructType, optional: bool = False
    ) -> DataFrame:
        if table in self.given:
            return self.given[table].select(*schema.names).to(schema)
        if file_format := self._format_of(table):
            path = self._path(table, file_format)
            return self.spark.read.load(
                path, file_format, schema, **_READ_OPTIONS_BY_FORMAT[file_format]
            )
        if optional and files.exists(self.spark, self.folder):
            return create_literal_df(self.spark, [], schema)
        raise FileNotFoundError(f"There is no table {table!r} in {self.folder}")

    @property
    def readings(self) -> DataFrame:
        """The hourly history. May contain duplicate rows and null dates or hours."""
        return self._read("readings", schemas.READINGS_SCHEMA)

    @property
    def feed_rows(self) -> DataFrame:
        """Raw rows from the market's daily responses, as unparsed strings."""
        return self._read("feed_rows", schemas.FEED_ROWS_SCHEMA)

    def feed_rows_of(self, request_dates: Collection[str]) -> DataFrame:
        """Return the feed rows for the given request dates (yyyy-MM-dd)."""
        return self.feed_rows.filter(is_in_days("request_date", request_dates))

    @property
    def fetch_attempts(self) -> DataFrame:
        """One record per request to the market, written after that request's feed rows."""
        return self._read("fetch_attempts", schemas.FETCH_ATTEMPTS_SCHEMA)

    @property
    def fetch_log(self) -> DataFrame:
        """Days with issues logged by previous runs, if any."""
        return self._read("fetch_log", schemas.FETCH_LOG_SCHEMA, optional=True)

    @property
    def history_lines(self) -> DataFrame:
        """Raw lines from archived CSV exports of the history."""
        return self._read("history_lines", schemas.HISTORY_LINES_SCHEMA)

    @property
    def plants(self) -> DataFrame:
        """The registry, one row per plant."""
        return self._read("plants", schemas.PLANTS_SCHEMA)

    @property
    def annual_reports(self) -> DataFrame:
        """Each company's published net output by year and fuel, if any."""
        return self._read(
            "annual_reports", schemas.ANNUAL_REPORTS_SCHEMA, optional=True
        )

    @property
    def plant_id_changes(self) -> DataFrame:
        """Plant IDs retired by the market, if any, with their successors."""
        return self._read(
            "plant_id_changes", schemas.PLANT_ID_CHANGES_SCHEMA, optional=True
        )


# Input to a named query: a Dataset or the path to its directory.
Source = Dataset | str
