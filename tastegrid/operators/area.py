"""Study area: restaurants of the city placed on the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.config import BROADCAST_KEY_ROWS, CITY_BOX, CITY_GRID, RESTAURANT_CATEGORY, BoundingBox, Grid
from tastegrid.functions.geo import grid_cell, in_box
from tastegrid.operators.joins import semi_join


def restaurants(businesses: DataFrame, category: str = RESTAURANT_CATEGORY) -> DataFrame:
    """Businesses whose categories contain exactly ``category``; null arrays never match."""
    return businesses.where(F.coalesce(F.array_contains("categories", F.lit(category)), F.lit(False)))


def in_city_box(points: DataFrame, box: BoundingBox = CITY_BOX,
                lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose point lies in the bounding box, edges included."""
    return points.where(in_box(lat, lon, box))


def with_cell(points: DataFrame, grid: Grid = CITY_GRID, lat: str = "latitude",
              lon: str = "longitude", name: str = "cell") -> DataFrame:
    return points.withColumn(name, grid_cell(lat, lon, grid))


def locate_restaurants(businesses: DataFrame, box: BoundingBox = CITY_BOX, grid: Grid = CITY_GRID,
                       category: str = RESTAURANT_CATEGORY) -> DataFrame:
    """(business_id, cell) of every restaurant in the box and on the grid.

    The box test comes first so the scan can skip far-away rows before the
    cell arithmetic runs.
    """
    located = with_cell(in_city_box(restaurants(businesses, category), box), grid)
    return located.where(F.col("cell") >= 0).select("business_id", "cell")


def area_records(businesses: DataFrame, area_keys: DataFrame,
                 max_broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Full business records of the study-area keys; duplicates in the key list are harmless."""
    return semi_join(businesses, area_keys.select("business_id"), "business_id", max_broadcast_rows)
