"""Join helpers that broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each partition counts its own."""
    return df.count() <= max_rows


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small, unchanged otherwise.

    Beyond the bound the join falls back to a shuffle join, where adaptive
    execution splits skewed keys.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def semi_join(big: DataFrame, keys: DataFrame, on, max_rows: int) -> DataFrame:
    """Rows of ``big`` whose key occurs in ``keys``; a repeated key never multiplies rows."""
    return big.join(small_side(keys, max_rows), on=on, how="left_semi")
