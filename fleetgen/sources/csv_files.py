"""CSV reader and writer with lossless round-tripping.

Spark's defaults trim whitespace, escape quotes with a backslash and read empty strings as null.
These options follow RFC 4180 instead: null is an empty field and an empty string is ``""``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgen.sources.files import GZIP_OPTIONS

_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write one file per partition, each with a header. File names sort in partition order.

    With ``gzip`` the files are compressed, and a large partition is split across several files.
    """
    writer = df.write.options(**_CSV_OPTIONS, **(GZIP_OPTIONS if gzip else {}))
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, has_free_text: bool = True
) -> DataFrame:
    """Read files written by ``write_csv``, failing on any record that does not match ``schema``.

    Free text may contain line breaks, so only files without it can be split across tasks.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, mode="FAILFAST")
    if has_free_text:
        # An empty field is always null. A unique null sentinel keeps "" from being read as null too.
        reader = reader.options(multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.csv(path)
