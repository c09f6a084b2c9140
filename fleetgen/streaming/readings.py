"""Tables that are updated incrementally from a stream of hourly readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetgen.functions.calendar import (
    HAS_VALID_DATE_AND_HOUR,
    hour_index_to_date,
    to_hour_index,
    hour_index_to_hour,
)
from fleetgen.operators.rollup import (
    aggregate_unrounded_months,
    filter_owned_days,
    aggregate_plant_days,
    round_monthly_output,
)
from fleetgen.schemas import DATE, LONG, STRING, SUMMED_MWH_TYPE, record
from fleetgen.streaming.runner import LiveTable, RunningSums


class MonthlyGeneration(RunningSums):
    """Monthly totals per plant, matching the batch rollup. Sums are rounded only on read."""

    schema = record(
        period=STRING, plant_id=LONG, n_rows=LONG, production_mwh=SUMMED_MWH_TYPE
    )
    keys = ("period", "plant_id")
    partition = "left(period, 4)"

    def __init__(self, folder: str, plants: DataFrame):
        super().__init__(plants.sparkSession, folder)
        self._plants = plants

    def sums(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_unrounded_months(batch_df, self._plants)

    def read(self) -> DataFrame:
        return round_monthly_output(self.table.read())


class RollingOutput(RunningSums):
    """Registered plants' owned output by fuel type, over ``n_days`` windows that slide daily."""

    schema = record(
        fuel_type=STRING, local_date=DATE, n_rows=LONG, production_mwh=SUMMED_MWH_TYPE
    )
    keys = ("fuel_type", "local_date")

    def __init__(self, folder: str, plants: DataFrame, n_days: int = 7):
        super().__init__(plants.sparkSession, folder)
        self._plants = plants
        self._n_days = n_days

    def sums(self, batch_df: DataFrame) -> DataFrame:
        daily_totals = filter_owned_days(
            aggregate_plant_days(batch_df), self._plants, "fuel_type"
        )
        return (
            daily_totals.groupBy(*self.keys)
            .sum("n_rows", "production_mwh")
            .toDF(*self.schema.names)
        )

    def read(self) -> DataFrame:
        """Compute sliding windows from stored daily totals, so each reading is summed only once."""
        return (
            self.table.read()
            .selectExpr(
                "*", f"explode(sequence(0, {self._n_days - 1})) AS days_into_window"
            )
            .groupBy(
                "fuel_type",
                expr("date_sub(local_date, days_into_window) AS first_date"),
            )
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("production_mwh").alias("production_mwh"),
            )
        )


class PlantActivity(LiveTable):
    """Tracks when each plant last reported and last produced.

    Elapsed time is measured against the latest hour reported by any plant id, registered or not.
    """

    schema = record(plant_id=LONG, last_reported=LONG, last_produced=LONG)
    keys = ("plant_id",)

    def __init__(self, folder: str, plants: DataFrame, silent_after_hours: int = 24):
        super().__init__(plants.sparkSession, folder)
        self._plants = plants
        self._silent_after_hours = silent_after_hours

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(HAS_VALID_DATE_AND_HOUR)
            .withColumn("hour", to_hour_index("local_date", "local_hour"))
            .groupBy("plant_id")
            .agg(
                expr("max(hour) AS last_reported"),
                expr("max(IF(production_mwh > 0, hour, NULL)) AS last_produced"),
            )
        )

    def read(self) -> DataFrame:
        """Return one row per registered plant. Plants that never reported also count as silent."""
        activity_df = self.table.read()
        is_silent = (
            f"hours_silent IS NULL OR hours_silent >= {self._silent_after_hours}"
        )
        return (
            self._plants.join(activity_df, "plant_id", "left")
            .withColumn("latest", activity_df.agg(F.max("last_reported")).scalar())
            .select(
                "plant_id",
                hour_index_to_date("last_reported").alias("last_date"),
                hour_index_to_hour("last_reported").alias("last_hour"),
                expr("latest - last_reported AS hours_silent"),
                expr("latest - last_produced AS hours_idle"),
            )
            .selectExpr("*", f"{is_silent} AS is_silent")
        )
