"""Random audit sampling, stratified by plant and year."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    year,
)

from fleetgen.functions.calendar import HAS_VALID_DATE
from fleetgen.operators.joins import fits_broadcast
from fleetgen.schemas import READINGS_SCHEMA
from fleetgen.session import materialize

# Probability that pre-filtering leaves a stratum with too few rows to sample, which fails the job.
_UNDERSAMPLING_PROBABILITY = 1e-25


def file_row_id() -> Column:
    """Return a unique row ID for a Parquet scan that does not depend on partitioning."""
    return struct("_metadata.file_name", "_metadata.row_index")


def scan_row_id() -> Column:
    """Return a unique row ID for any unshuffled table, stable only under the same partitioning."""
    return monotonically_increasing_id()


def _compute_oversample_size(sample_size: int) -> float:
    """Return Meng's bound from "Scalable Simple Random Sampling and Stratified Sampling" (2013)."""
    margin = -math.log(_UNDERSAMPLING_PROBABILITY)
    return sample_size + margin + math.sqrt(margin**2 + 2 * margin * sample_size)


def stratified_sample(
    readings: DataFrame, row_id: Column, sample_size: int = 24, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` readings per plant and year, uniformly and without replacement.

    Each row gets a sort key between 0 and 1 by hashing its content and ``row_id``, so duplicates
    are sampled independently and results are deterministic across reruns and task retries. Rows
    with the smallest keys are selected, and each task shuffles only its local top-k per stratum.
    If the stratum sizes can be broadcast, they set a threshold that pre-filters rows before the sort.
    """
    strata_cols = ["plant_id", "year"]
    dated = readings.filter(HAS_VALID_DATE).withColumn("year", year("local_date"))
    stratum_sizes = materialize(
        dated.groupBy(*strata_cols).agg(count("*").alias("n_stratum"))
    )
    sort_key = xxhash64(lit(seed), row_id, *READINGS_SCHEMA.names) / 2.0**64 + 0.5
    candidates = dated.withColumn("lot", sort_key)
    if fits_broadcast(stratum_sizes):
        with_sizes = candidates.join(broadcast(stratum_sizes), strata_cols)
        candidates = with_sizes.filter(
            f"lot * n_stratum <= {_compute_oversample_size(sample_size)}"
        ).drop("n_stratum")
    partition_clause = "PARTITION BY plant_id, year"
    sampled = (
        candidates.selectExpr(
            "*", f"row_number() OVER ({partition_clause} ORDER BY lot) AS draw_no"
        )
        .filter(f"draw_no <= {sample_size}")
        .selectExpr("*", f"count(*) OVER ({partition_clause}) AS n_drawn")
    )
    size_error = "raise_error('A stratum came up short; draw again with another seed.')"
    return stratum_sizes.join(sampled, strata_cols, "left").selectExpr(
        *strata_cols,
        f"IF(n_drawn = least(n_stratum, {sample_size}), draw_no, {size_error}) AS draw_no",
        "n_stratum",
        "local_date",
        "local_hour",
        "production_mwh",
    )
