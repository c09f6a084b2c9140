"""Parsers for string fields in the feed and CSV exports.

Each returns null for malformed input, so one bad field never aborts a job. Spark's casts accept
more than the formats allow, such as non-ASCII digits, so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when, zeroifnull

from fleetgen.schemas import READING_MWH_TYPE

# Field patterns. They are anchored with \z because $ would allow a trailing newline.
_DIGITS = r"^[0-9]++\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = r"^(?:(?:[01][0-9]|2[0-3])(?::00)?|[0-9])\z"
_NUMBER = r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?\s*+\z"


def _cast_if_matches(
    text: str, pattern: str, data_type: str, length: int | None = None
) -> str:
    value = text if length is None else f"substring({text}, 1, {length})"
    return f"IF({text} RLIKE r'{pattern}', try_cast({value} AS {data_type}), NULL)"


def parse_id(text: str) -> Column:
    """Parse ASCII digits as a 64-bit integer, ignoring leading zeros."""
    return expr(_cast_if_matches(text, _DIGITS, "BIGINT"))


def plant_id_in_name(name: str) -> Column:
    """Extract the trailing plant id from a market name of the form ``NAME-CODE-ID``."""
    return when(
        expr(f"contains({name}, '-')"), parse_id(f"substring_index({name}, '-', -1)")
    )


def parse_date(text: str) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any time or offset that follows."""
    return expr(_cast_if_matches(text, _ISO_DATE, "DATE", length=10))


def parse_hour(text: str) -> Column:
    """Parse an hour from 0 to 23, formatted as ``7``, ``07`` or ``07:00``."""
    return expr(_cast_if_matches(text, _HOUR, "INT", length=2))


def parse_mwh(text: str) -> Column:
    """Parse a finite number with at most 12 integer digits, rounded to 6 decimal places.

    A sign, an exponent and surrounding whitespace are allowed; decimal commas and units are not.
    """
    return expr(_cast_if_matches(text, _NUMBER, READING_MWH_TYPE.simpleString()))


def mwh_or_zero(text: str) -> Column:
    """Parse an MWh value for storage, treating unparseable input as a reported zero."""
    return zeroifnull(parse_mwh(text))
