"""The landing zone for market API responses, stored as JSON and partitioned by request date.

Rows alone cannot distinguish a failed call from an empty response, or a missing column from a null
one, so each call also writes an attempt record after its rows.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from fleetgen.frames import create_literal_df, repartition_by_keys
from fleetgen.schemas import FEED_ROWS_SCHEMA, FETCH_ATTEMPTS_SCHEMA
from fleetgen.session import with_concurrent_writers
from fleetgen.sources import files

# Maps the market API's response column names to feed column names.
RESPONSE_COLUMNS = {
    "date": "date_text",
    "hour": "hour_text",
    "powerPlantName": "power_plant_name",
    "total": "total_text",
}

_PARTITION_PREFIX = "request_date="

# An open JSON writer uses little memory, so a task can write many date partitions without sorting.
_MAX_OPEN_PARTITIONS = 256


@dataclass(frozen=True)
class LandingZone:
    """``<folder>/rows/`` and ``<folder>/attempts/``, partitioned as ``request_date=yyyy-MM-dd``.

    When given yyyy-MM-dd ``days``, the readers list and scan only those partitions.
    They support both uncompressed and gzipped files.
    """

    spark: SparkSession
    folder: str

    def land_response(
        self, request_date: date, attempt: int, response: DataFrame
    ) -> None:
        """Write a response, which uses the market API's column names, and its attempt record.

        ``attempt`` must be higher than any earlier attempt for the date, including incomplete ones.
        """
        string_cols = [
            (col(name) if name in response.columns else lit(None)).cast("string")
            for name in RESPONSE_COLUMNS
        ]
        feed_rows = response.select(lit(request_date), lit(attempt), *string_cols)
        self.land_rows(
            feed_rows.toDF("request_date", "attempt", *RESPONSE_COLUMNS.values())
        )
        self._record(request_date, attempt, None, response.columns)

    def land_error(self, request_date: date, attempt: int, error: str) -> None:
        """Write the attempt record for a call that raised an exception."""
        self._record(request_date, attempt, error, None)

    def land_rows(self, feed_rows: DataFrame) -> None:
        """Append response rows as gzipped JSON. They arrive by date, so no shuffle is needed."""
        self._land(
            with_concurrent_writers(feed_rows, _MAX_OPEN_PARTITIONS),
            "rows",
            **files.GZIP_OPTIONS,
        )

    def land_attempts(self, attempts: DataFrame) -> None:
        """Append attempt records, one file per day. Their response rows must be written first."""
        self._land(repartition_by_keys(attempts, ["request_date"]), "attempts")

    def rows(self, days: Collection[str] | None = None) -> DataFrame:
        return self._read("rows", FEED_ROWS_SCHEMA, days)

    def attempts(self, days: Collection[str] | None = None) -> DataFrame:
        return self._read("attempts", FETCH_ATTEMPTS_SCHEMA, days)

    def attempt_stream(self, files_per_batch: int = 1_000) -> DataFrame:
        """Read attempt records as a stream. Each file covers at most one day."""
        path = f"{self.folder}/attempts"
        files.make_dir(self.spark, path)
        reader = self.spark.readStream.schema(FETCH_ATTEMPTS_SCHEMA).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=files.UNLIMITED_FILE_AGE
        )
        # A stream started on an empty directory discovers no partitions, so parse the file path.
        request_date = regexp_extract(
            "_metadata.file_path", r"/request_date=([^/]+)/[^/]+$", 1
        )
        attempts_df = reader.json(path, mode="FAILFAST", recursiveFileLookup=True)
        return attempts_df.withColumn("request_date", request_date.cast("date"))

    def _record(self, *fields: object) -> None:
        self.land_attempts(
            create_literal_df(self.spark, [fields], FETCH_ATTEMPTS_SCHEMA)
        )

    def _land(self, df: DataFrame, kind: str, **options: str | int) -> None:
        writer = df.write.mode("append").options(**options)
        writer.partitionBy("request_date").json(f"{self.folder}/{kind}")

    def _read(
        self, kind: str, schema: StructType, days: Collection[str] | None
    ) -> DataFrame:
        base_path = f"{self.folder}/{kind}"
        names = files.list_dir(self.spark, base_path)
        available_days = {
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        }
        selected_days = sorted(
            available_days if days is None else available_days.intersection(days)
        )
        if not selected_days:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(
            basePath=base_path, mode="FAILFAST"
        )
        return reader.json(
            [f"{base_path}/{_PARTITION_PREFIX}{day}" for day in selected_days]
        ).select(*schema.names)
