"""Joins of points by great-circle distance, without comparing all pairs.

Points fall into bins that are at least as wide and as high as the radius.  One side
is copied to its own bin and the eight around it, so an equality join on the bin
brings every pair within the radius together, also across bin borders.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000.0


def great_circle(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance in metres on a sphere, by the haversine formula."""
    half = F.pow(F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2), F.lit(2.0))
    half += F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), F.lit(2.0))
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def located(lat: str = "latitude", lon: str = "longitude") -> Column:
    """True for points that can be near something: both coordinates are there and finite."""
    return F.coalesce((F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf")), F.lit(False))


def _bin(row: Column, height: float, step: int = 0) -> Column:
    """The bin of a longitude in a row of bins; its width covers the radius at the row's end towards the pole."""
    polewards = F.least(F.greatest(F.abs(row), F.abs(row + 1)) * height + height, F.lit(89.9))
    return F.struct(row.cast("long").alias("row"), (F.floor(F.col("longitude") * F.cos(F.radians(polewards)) / height) + step).alias("column"))


def with_bin(points: DataFrame, radius: float) -> DataFrame:
    """Adds ``bin``, the point's own bin; points without a location are left out."""
    height = math.degrees(radius / EARTH_METRES) * 1.01
    return points.where(located()).withColumn("bin", _bin(F.floor(F.col("latitude") / height), height))


def with_near_bins(points: DataFrame, radius: float) -> DataFrame:
    """One row for each of the nine bins that can hold points within ``radius`` metres.

    Points on the two sides of the 180th meridian don't meet.
    """
    height = math.degrees(radius / EARTH_METRES) * 1.01
    row = F.floor(F.col("latitude") / height)
    bins = [_bin(row + up, height, step) for up in (-1, 0, 1) for step in (-1, 0, 1)]
    return points.where(located()).withColumn("bin", F.explode(F.array(*bins)))
