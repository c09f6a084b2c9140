"""Match discontinued plant ids to their likely successor ids.

When the market assigns a plant a new id, the old id stops reporting, the new id starts after a
typical gap, and output keeps a similar size and shape. The gap and the feature spreads are
estimated from recorded id changes. The start and end of each id are then represented as vectors of
day, size and shape, scaled by the fitted spreads. The successor is the id whose start vector is the
nearest neighbor of the old id's end vector.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, floor

from fleetgen.frames import as_scalar_subquery
from fleetgen.models.day_shapes import SHAPE_FEATURES, extract_day_shapes
from fleetgen.operators.joins import tiled_join
from fleetgen.session import materialize

EDGE_DAYS = 14
TILE_SIZE = 256

# Maximum distance to a successor, in spreads: for timing, for size, and as RMS over all coordinates.
MAX_SPREADS = 4

# Minimum tolerance around the typical gap, in days.
MIN_TOLERANCE = 3

# The search grid is refined until it yields about this many candidate pairs per discontinued id.
PAIRS_PER_ID = 1000

# Prior spread of each feature, weighted as one training example.
_PRIOR_SPREADS = {"log_size": 0.3, **dict.fromkeys(SHAPE_FEATURES, 0.15)}

# Values imputed when an id never reported the hours needed to compute a feature.
_FEATURE_DEFAULTS = {
    "night": "1",
    "midday": "1",
    "evening": "1",
    "roughness": "median(swing)",
}

# Deviations are clipped at this multiple of their median, so a bad record cannot skew the fit.
_OUTLIER_FACTOR = 5

_N_COORDINATES = 1 + len(_PRIOR_SPREADS)
_WIDEST_RADIUS = MAX_SPREADS * math.sqrt(_N_COORDINATES)
_NARROWEST_RADIUS = 0.01


@dataclass(frozen=True)
class IdChangeModel:
    """Fitted parameters of an id change: typical gap, gap tolerance and per-feature spreads."""

    gap_days: float
    leeway_days: float
    spreads: dict[str, float]

    def point(self, day_expr: str, features_col: str) -> Column:
        """Build a scaled vector from a day number and a feature struct, timing and size first."""
        timing = expr(f"double({day_expr})") * (MAX_SPREADS / (self.leeway_days + 0.25))
        scaled = (
            col(features_col)[name] / spread for name, spread in self.spreads.items()
        )
        return array(timing, *scaled)


def get_id_lifespans(readings: DataFrame) -> DataFrame:
    """Return each id's first and last date, with its ``opening`` and ``closing`` size and shape."""
    days = extract_day_shapes(readings).selectExpr(
        "*",
        "ln(peak_mwh) AS log_size",
        "count(peak_mwh) OVER (PARTITION BY plant_id ORDER BY local_date) AS place",
        "count(peak_mwh) OVER (PARTITION BY plant_id) AS n_productive",
    )

    def median_features(is_edge: str) -> Column:
        fields = (
            f"nvl(median({f}) FILTER (WHERE {is_edge}), {_FEATURE_DEFAULTS.get(f, 'NULL')}) AS {f}"
            for f in _PRIOR_SPREADS
        )
        return expr(f"struct({', '.join(fields)})")

    return days.groupBy("plant_id").agg(
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
        median_features(f"place <= {EDGE_DAYS}").alias("opening"),
        median_features(f"place > n_productive - {EDGE_DAYS}").alias("closing"),
    )


def _select_span_ends(spans: DataFrame) -> DataFrame:
    return spans.selectExpr("plant_id AS old_plant_id", "last_date", "closing")


def _select_span_starts(spans: DataFrame) -> DataFrame:
    return spans.selectExpr("plant_id AS new_plant_id", "first_date", "opening")


def fit_id_change_model(spans: DataFrame, id_changes: DataFrame) -> IdChangeModel:
    """Fit the model on all recorded changes where both ids have readings, regardless of the gap."""
    examples = (
        id_changes.join(_select_span_ends(spans), "old_plant_id")
        .join(_select_span_starts(spans), "new_plant_id")
        .selectExpr(
            "datediff(first_date, last_date) AS gap",
            *(
                f"abs(opening.{feature} - closing.{feature}) AS {feature}"
                for feature in _PRIOR_SPREADS
            ),
        )
    )
    (gap_days,) = examples.selectExpr("nvl(median(gap), 1)").first()
    deviations = examples.withColumn("gap", F.abs(col("gap") - gap_days))
    medians = deviations.selectExpr(
        *(f"nvl(median({c}), 0) AS {c}" for c in examples.columns)
    ).first()

    def clip_outliers(name: str) -> str:
        return f"nvl2({name}, least({name}, {_OUTLIER_FACTOR * medians[name]}D), NULL)"

    def estimate_spread(feature: str, prior: float) -> str:
        sum_of_squares = f"zeroifnull(sum(pow({clip_outliers(feature)}, 2)))"
        return f"sqrt(({sum_of_squares} + {prior**2}) / (count({feature}) + 1))"

    leeway_days, *spreads = deviations.selectExpr(
        f"greatest(max({clip_outliers('gap')}), {MIN_TOLERANCE})",
        *(estimate_spread(feature, prior) for feature, prior in _PRIOR_SPREADS.items()),
    ).first()
    return IdChangeModel(
        gap_days, leeway_days, dict(zip(_PRIOR_SPREADS, spreads, strict=True))
    )


def find_nearest_successors(
    old_ids: DataFrame,
    new_ids: DataFrame,
    max_pairs: int,
    radius: float = _WIDEST_RADIUS,
) -> DataFrame:
    """Match each ``old_plant_id``'s ``end`` to the ``new_plant_id`` with the nearest ``start``.

    This is an exact nearest-neighbor search on a grid. Cells are twice as wide as the radius, so
    all neighbors within the radius fall in two cells per coordinate. If that yields more than
    ``max_pairs`` candidate pairs, a recursive search at half the radius matches most ids first, so
    the grid gets finer as the fleet grows.
    """
    radii = [min(radius, MAX_SPREADS)] * 2 + [radius] * (_N_COORDINATES - 2)
    cell_keys = [f"cell_{i}" for i in range(_N_COORDINATES)]
    starts = new_ids.withColumns(
        {cell_keys[i]: floor(col("start")[i] / (2 * r)) for i, r in enumerate(radii)}
    )

    def assign_cells(ends: DataFrame) -> tuple[DataFrame, DataFrame]:
        for i, r in enumerate(radii):
            first_cell = floor(col("end")[i] / (2 * r) - 0.5)
            ends = ends.withColumn(
                cell_keys[i], explode(array(first_cell, first_cell + 1))
            )
        end_counts = ends.groupBy(*cell_keys).agg(count("*").alias("n_left"))
        start_counts = starts.groupBy(*cell_keys).agg(count("*").alias("n_right"))
        return ends, materialize(end_counts.join(start_counts, cell_keys))

    def find_nearest(ends: DataFrame, cell_counts: DataFrame) -> DataFrame:
        join_sides = ends.join(cell_counts, cell_keys), starts.join(
            cell_counts, cell_keys
        )
        offsets = [f"abs(start[{i}] - `end`[{i}])" for i in range(_N_COORDINATES)]
        distance = f"sqrt({' + '.join(f'pow({offset}, 2)' for offset in offsets)})"
        return materialize(
            tiled_join(
                *join_sides, cell_keys, "old_plant_id", "new_plant_id", TILE_SIZE
            )
            .filter(f"old_plant_id != new_plant_id AND {distance} <= {radius}")
            .filter(f"greatest({offsets[0]}, {offsets[1]}) <= {MAX_SPREADS}")
            .groupBy("old_plant_id")
            .agg(expr(f"min(struct({distance} AS length, new_plant_id)) AS nearest"))
            .select("old_plant_id", "nearest.*")
        )

    ends, cell_counts = assign_cells(old_ids)
    (n_pairs,) = cell_counts.selectExpr("zeroifnull(sum(n_left * n_right))").first()
    if n_pairs <= max_pairs or radius <= _NARROWEST_RADIUS:
        return find_nearest(ends, cell_counts)
    matched = find_nearest_successors(old_ids, new_ids, max_pairs, radius / 2)
    return matched.union(
        find_nearest(*assign_cells(old_ids.join(matched, "old_plant_id", "left_anti")))
    )


def suggest_successions(
    readings: DataFrame, plants: DataFrame, id_changes: DataFrame
) -> DataFrame:
    """Return the most likely successor of each discontinued id that has a plausible match.

    ``distance`` is about 1 for a true change. If a change is already recorded, ``verdict`` is
    ``confirms`` or ``contradicts``. Otherwise it is ``proposes``, or ``outmatched`` if the new id
    is a closer match for another discontinued id, which can happen when a plant simply closed.

    ``n_alike`` counts the new ids with an identical start date and opening features. Such ties
    resolve to the recorded id if it is among them, and otherwise to the smallest id.
    """
    spans = materialize(get_id_lifespans(readings))
    model = fit_id_change_model(spans, id_changes)
    date_range = as_scalar_subquery(
        spans.selectExpr("min(first_date) AS first", "max(last_date) AS last")
    )
    producers = spans.filter("opening.log_size IS NOT NULL")
    old_ids = _select_span_ends(
        producers.filter(col("last_date") < date_range["last"])
    ).withColumn(
        "end", model.point(f"unix_date(last_date) + {model.gap_days}", "closing")
    )
    new_ids = materialize(
        _select_span_starts(producers.filter(col("first_date") > date_range["first"]))
        .groupBy("first_date", "opening")
        .agg(F.min("new_plant_id").alias("new_plant_id"), count("*").alias("n_alike"))
        .withColumn("start", model.point("unix_date(first_date)", "opening"))
    )
    matches = find_nearest_successors(
        old_ids.select("old_plant_id", "end"),
        new_ids.select("new_plant_id", "start"),
        PAIRS_PER_ID * old_ids.count(),
    )
    min_distances = matches.groupBy("new_plant_id").agg(
        F.min("length").alias("least_length")
    )
    recorded = id_changes.join(
        _select_span_starts(spans), "new_plant_id", "left"
    ).selectExpr(
        "old_plant_id",
        "new_plant_id AS recorded_id",
        "struct(first_date, opening) AS recorded_start",
    )
    is_confirmed = "recorded_start = struct(first_date, opening)"
    plant_names = plants.selectExpr(
        "plant_id AS new_plant_id", "plant_name AS new_plant_name"
    )
    return (
        matches.join(min_distances, "new_plant_id")
        .join(new_ids, "new_plant_id")
        .join(old_ids, "old_plant_id")
        .join(recorded, "old_plant_id", "left")
        .withColumn(
            "new_plant_id", expr(f"IF({is_confirmed}, recorded_id, new_plant_id)")
        )
        .join(plant_names, "new_plant_id", "left")
        .selectExpr(
            "old_plant_id",
            "new_plant_id",
            "new_plant_name",
            "last_date",
            "first_date",
            "exp(opening.log_size - closing.log_size) AS size_ratio",
            f"length / sqrt({_N_COORDINATES}) AS distance",
            "n_alike",
            """CASE
                WHEN recorded_id = new_plant_id THEN 'confirms'
                WHEN recorded_id IS NOT NULL THEN 'contradicts'
                WHEN length > least_length THEN 'outmatched'
                ELSE 'proposes'
            END AS verdict""",
        )
    )
