"""Weather for places without readings of their own, from the nearest monitor that has them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.constants import WEATHER_FEATURE, WEATHER_VARIABLES

EARTH_RADIUS_KM = 6371.0
#: Distances computed at once.
_BLOCK = 4_000_000


def positions(rows: DataFrame, monitor: Sequence[str]) -> DataFrame:
    """Each monitor's position: its greatest valid latitude, then longitude.  Monitors without one have no row."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    best = rows.where(valid).groupBy(*monitor).agg(F.max(F.struct("latitude", "longitude")).alias("at"))
    return best.select(*monitor, "at.latitude", "at.longitude")


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances in km from every position in ``a`` to every one in ``b`` (latitude, longitude)."""
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def nearest_weather(wanted: DataFrame, weather: DataFrame, places: DataFrame, monitor: Sequence[str]) -> DataFrame:
    """The four weather means of every wanted monitor and month, with the largest distance they come from.

    ``wanted`` has the monitor's columns, year and month; ``weather`` has
    these, variable and mean.  A monitor's own mean counts first, at distance
    0, then that of the nearest monitor with one; the smallest codes win ties.
    Months for which a group has no mean anywhere have no rows.

    The search runs per group and month.  A task holds the monitors that
    reported then, never their readings.
    """
    monitor = list(monitor)
    month, key = ["variable", "year", "month"], [*monitor, "year", "month"]
    known = weather.where("mean IS NOT NULL").join(places, monitor).select(*key, "variable", "latitude", "longitude", "mean")
    groups = F.explode(F.array(*[F.lit(v) for v in WEATHER_VARIABLES])).alias("variable")
    asked = wanted.select(*key).distinct().join(places, monitor).select(*key, groups, "latitude", "longitude")
    own = asked.join(known.select(*key, "variable", "mean"), [*key, "variable"]).select(*key, "variable", "mean", F.lit(0.0).alias("distance"))
    without = asked.join(known.select(*key, "variable"), [*key, "variable"], "left_anti")

    def search(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        if ask.empty or have.empty:
            return pd.DataFrame(columns=[*key, "variable", "mean", "distance"])
        have = have.sort_values(monitor)
        at, there = ask[["latitude", "longitude"]].to_numpy(), have[["latitude", "longitude"]].to_numpy()
        best, km = [], []
        for part in np.array_split(at, len(at) * len(there) // _BLOCK + 1):
            apart = _distances(part, there)
            best.append(apart.argmin(1))
            km.append(apart.min(1))
        return ask[[*key, "variable"]].assign(mean=have["mean"].to_numpy()[np.concatenate(best)], distance=np.concatenate(km))

    # Both sides descend from the positions, so each gets column identities of its own.
    ask, have = (df.select(*[F.col(c).alias(c) for c in df.columns]) for df in (without, known))
    found = own.unionByName(ask.groupBy(*month).cogroup(have.groupBy(*month)).applyInPandas(search, own.schema))
    means = [F.max(F.when(F.col("variable") == v, F.col("mean"))).alias(WEATHER_FEATURE[v]) for v in WEATHER_VARIABLES]
    wide = found.groupBy(*key).agg(*means, F.max("distance").alias("distance_km"), F.count("*").alias("_groups"))
    return wide.where(F.col("_groups") == len(WEATHER_VARIABLES)).drop("_groups")
