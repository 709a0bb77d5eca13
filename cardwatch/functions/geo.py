"""Postcode locations and great-circle distance.

The postcode table is a lookup of bounded size (one row per postcode), so it
is broadcast to every task once its row count is checked against a bound;
beyond the bound the join falls back to a shuffle join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import BROADCAST_MAX_ROWS


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float) -> Column:
    """Haversine distance in km, lat and lon in degrees, asin argument capped at 1."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Not least(), which skips nulls: an unknown place has no distance.
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h)))


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float, radius_km: float) -> float:
    """The same distance on Python floats, for the per-card scoring fold."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dlat = p2 - p1
    dlon = math.radians(lon2) - math.radians(lon1)
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    return 2.0 * radius_km * math.asin(min(1.0, math.sqrt(h)))


def locations(geo: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per postcode (postcode, lat, lon), marked for broadcast when its size is within bound.

    Rows equal in postcode are copies, so any one of them serves.
    """
    table = geo.select("postcode", "lat", "lon").dropDuplicates(["postcode"])
    if geo.count() <= max_rows:
        return F.broadcast(table)
    return table


def attach_location(df: DataFrame, places: DataFrame, postcode_col: str, lat_col: str, lon_col: str) -> DataFrame:
    """Left-join the location of ``postcode_col`` (exact text) as ``lat_col``, ``lon_col``."""
    loc = places.select(
        F.col("postcode").alias("_pc"), F.col("lat").alias(lat_col), F.col("lon").alias(lon_col)
    )
    return df.join(loc, df[postcode_col] == loc["_pc"], "left").drop("_pc")
