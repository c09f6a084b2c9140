"""Cluster plant ids by hourly generation profile: baseload, peaking, daylight and so on."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    min_by,
    sqrt,
    struct,
    zip_with,
)

from fleetgen.frames import create_literal_df
from fleetgen.functions.calendar import HAS_VALID_DATE_AND_HOUR
from fleetgen.functions.energy import sum_readings
from fleetgen.operators.profiles import aggregate_per_hour
from fleetgen.schemas import DOUBLE, INT, LONG, record
from fleetgen.session import materialize

_CLUSTERS_SCHEMA = record(plant_id=LONG, peak_hour=INT, cluster_no=INT, distance=DOUBLE)


def hourly_shares(readings: DataFrame) -> DataFrame:
    """Return each plant id's 24 hourly ``shares`` of positive output and earliest ``peak_hour``."""
    hourly = (
        readings.filter(f"{HAS_VALID_DATE_AND_HOUR} AND production_mwh > 0")
        .groupBy("plant_id", "local_hour")
        .agg(sum_readings().alias("mwh"))
    )
    shares = aggregate_per_hour(
        "max(IF(local_hour = {hour}, double(mwh), 0)) / double(sum(mwh))"
    )
    peak_hour = min_by("local_hour", struct(-col("mwh"), "local_hour"))
    return hourly.groupBy("plant_id").agg(
        peak_hour.alias("peak_hour"), shares.alias("shares")
    )


def cluster_profiles(
    readings: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each plant id's k-means cluster and its Euclidean distance from the centroid."""
    profiles = materialize(hourly_shares(readings))
    if profiles.isEmpty():
        return create_literal_df(readings.sparkSession, [], _CLUSTERS_SCHEMA)
    features = profiles.withColumn("features", array_to_vector(col("shares")))
    # The default solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=50, solver="row", predictionCol="cluster_no"
    )
    assignments = k_means.fit(features).transform(features)
    centroids = assignments.groupBy("cluster_no").agg(
        aggregate_per_hour("avg(shares[{hour}])").alias("mean")
    )
    squared_diffs = zip_with("shares", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    joined = assignments.join(broadcast(centroids), "cluster_no")
    return joined.withColumn("distance", distance).select(*_CLUSTERS_SCHEMA.names)
