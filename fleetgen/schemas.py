"""Explicit schemas for the input tables.

Dates are market-local days and always have 24 hours. They are never converted to
timestamps, so the session time zone has no effect on any result.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()

READING_MWH_TYPE = DecimalType(18, 6)
SUMMED_MWH_TYPE = DecimalType(28, 6)
MONTHLY_MWH_TYPE = DecimalType(24, 1)


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


READINGS_SCHEMA = record(
    local_date=DATE, local_hour=INT, plant_id=LONG, production_mwh=READING_MWH_TYPE
)

FEED_ROWS_SCHEMA = record(
    request_date=DATE,
    attempt=INT,
    date_text=STRING,
    hour_text=STRING,
    power_plant_name=STRING,
    total_text=STRING,
)

FETCH_ATTEMPTS_SCHEMA = record(
    request_date=DATE, attempt=INT, error_text=STRING, column_names=ArrayType(STRING)
)

FETCH_LOG_SCHEMA = record(local_date=DATE, status=STRING, detail=STRING)

HISTORY_LINES_SCHEMA = record(file_name=STRING, line_no=LONG, line_text=STRING)

PLANTS_SCHEMA = record(
    plant_id=LONG,
    plant_name=STRING,
    fuel_type=STRING,
    capacity_mw=DecimalType(10, 2),
    plant_location=STRING,
    owned_to=DATE,
    company_id=LONG,
    parent_plant_id=LONG,
)

ANNUAL_REPORTS_SCHEMA = record(
    company_id=LONG,
    report_year=INT,
    totals=ArrayType(record(fuel_type=STRING, reported_gwh=DecimalType(18, 1))),
)

PLANT_ID_CHANGES_SCHEMA = record(old_plant_id=LONG, new_plant_id=LONG, changed_on=DATE)
