"""Apply NumPy functions to day profiles, either per day or to each plant's full time series."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetgen.frames import apply_per_batch, apply_per_group
from fleetgen.functions.calendar import HOURS_PER_DAY
from fleetgen.functions.energy import WH_PER_MWH

ColumnsFunction = Callable[..., Mapping[str, Sequence]]


def _mwh_matrix(profiles: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(profiles["wh"]).to_numpy().reshape(-1, HOURS_PER_DAY)
        / WH_PER_MWH
    )


def map_days(
    profiles: DataFrame, func: ColumnsFunction, schema: StructType
) -> DataFrame:
    """Compute columns for each plant-day with ``func(mwh)``, without a shuffle.

    ``mwh`` is a batch that may span plants, with one row of 24 hourly values per plant-day and NaN
    for missing hours.
    """
    keys = ["plant_id", "local_date"]
    return apply_per_batch(
        profiles, keys, lambda batch: func(_mwh_matrix(batch)), schema
    )


def map_series(
    profiles: DataFrame, func: ColumnsFunction, schema: StructType
) -> DataFrame:
    """Call ``func(days, mwh, **attributes)`` for each plant and combine the returned columns.

    ``days`` holds the plant's reported dates in order, and ``mwh`` has a row for each. Any extra
    columns of ``profiles`` must be constant per plant; they are passed as ``attributes`` and kept
    in the result. A task holds one plant in memory at a time, about 70 kB per year of history.
    """
    keys = [name for name in profiles.columns if name not in ("local_date", "wh")]

    def apply_to_plant(table: pa.Table) -> Mapping[str, Sequence]:
        table = table.sort_by("local_date")
        attributes = {key: table[key][0].as_py() for key in keys if key != "plant_id"}
        return func(table["local_date"].to_numpy(), _mwh_matrix(table), **attributes)

    return apply_per_group(profiles, keys, apply_to_plant, schema)
