"""Bounding-box and grid-cell column expressions.

Both are plain arithmetic on columns, so they stay inside whole-stage code
generation and the box test can be pushed into Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.config import CITY_BOX, CITY_GRID, BoundingBox, Grid


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def in_box(lat: str | Column, lon: str | Column, box: BoundingBox = CITY_BOX) -> Column:
    """True when the point lies in the box, edges included.

    A plain conjunction of range tests, so Parquet scans receive it as
    pushed filters.  Null coordinates give null (a filter drops the row);
    Spark orders NaN above every number, so NaN fails the upper bound.
    """
    lat, lon = _col(lat), _col(lon)
    return ((lat >= F.lit(box.lat_min)) & (lat <= F.lit(box.lat_max))
            & (lon >= F.lit(box.lon_min)) & (lon <= F.lit(box.lon_max)))


def grid_row(lat: str | Column, grid: Grid = CITY_GRID) -> Column:
    """Grid row of a latitude (may fall outside 0..rows-1)."""
    return F.floor((_col(lat) - F.lit(grid.lat0)) / F.lit(grid.lat_step))


def grid_col(lon: str | Column, grid: Grid = CITY_GRID) -> Column:
    """Grid column of a longitude (may fall outside 0..cols-1)."""
    return F.floor((_col(lon) - F.lit(grid.lon0)) / F.lit(grid.lon_step))


def grid_cell(lat: str | Column, lon: str | Column, grid: Grid = CITY_GRID) -> Column:
    """Cell number row * cols + column, or -1 off the grid or for null/NaN input."""
    lat, lon = _col(lat), _col(lon)
    a, b = grid_row(lat, grid), grid_col(lon, grid)
    on_grid = (_finite(lat) & _finite(lon)
               & a.between(0, grid.rows - 1) & b.between(0, grid.cols - 1))
    return F.when(F.coalesce(on_grid, F.lit(False)), (a * grid.cols + b).cast("int")).otherwise(F.lit(-1))
