"""Seeded, order-independent hash buckets for splitting rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(salt: str, key: str | Column) -> Column:
    """First 8 hex digits of md5(salt + '|' + key) read as an unsigned integer."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}|"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def hash_bucket(salt: str, key: str | Column, buckets: int) -> Column:
    """The seeded md5 prefix modulo ``buckets``."""
    return F.pmod(md5_prefix_int(salt, key), F.lit(buckets)).cast("int")
