"""Groups of users with similar preference profiles (k-means over distinct profiles)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.features import N_SLOTS

SEED_PROFILES = 2000
MAX_PASSES = 100
STILL = 1e-9


def _starting_centres(profiles: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` different profiles, far apart: each is drawn with the squared distance to those before it."""
    rng = np.random.default_rng(1)
    chosen = [profiles[0]]
    gap = ((profiles - chosen[0]) ** 2).sum(1)
    while len(chosen) < k and gap.any():
        chosen.append(profiles[rng.choice(len(profiles), p=gap / gap.sum())])
        gap = np.minimum(gap, ((profiles - chosen[-1]) ** 2).sum(1))
    return np.array(chosen)


def _placed(profiles: DataFrame, centres: np.ndarray, means: np.ndarray) -> DataFrame:
    """Adds ``segment``, the nearest of ``centres``, and ``distance`` to that segment's row of ``means``."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["profile"].to_numpy())
                segment = np.stack([((rows - c) ** 2).sum(1) for c in centres], axis=1).argmin(1)
                yield batch.assign(segment=segment, distance=np.sqrt(((rows - means[segment]) ** 2).sum(1)))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in profiles.schema)
    return profiles.mapInPandas(place, f"{fields}, segment int, distance double")


def _mean(slot: int) -> Column:
    return F.sum(F.col("profile")[slot] * F.col("users")) / F.sum("users")


def taste_segments(profiles: DataFrame, checkpoint, k: int = 8, width: int = N_SLOTS) -> DataFrame:
    """(user_id, segment, size, distance) for (user_id, profile) rows, in ``k`` segments, none empty.

    Equal profiles share a segment, so with fewer than ``k`` different profiles each has
    its own.  ``distance`` is that to the mean profile of the segment's users.  The first
    centres come from at most SEED_PROFILES profiles; every pass then covers all of them
    until no centre moves.  A segment that loses all users restarts at the profile that
    lies furthest from its centre.
    """
    profiles = checkpoint(profiles.select("user_id", "profile"))
    distinct = checkpoint(profiles.groupBy("profile").agg(F.count(F.lit(1)).alias("users")))
    seeds = distinct.orderBy(F.xxhash64("profile"), "profile").limit(SEED_PROFILES).collect()
    if not seeds:
        return profiles.select("user_id", F.lit(0).alias("segment"), F.lit(0).cast("long").alias("size"),
                               F.lit(0.0).alias("distance"))
    centres = _starting_centres(np.array([row.profile for row in seeds], float), k)
    for _ in range(MAX_PASSES):
        found = _placed(distinct, centres, centres).groupBy("segment").agg(
            F.array(*map(_mean, range(width))).alias("mean"), F.max_by("profile", "distance").alias("furthest"),
            F.max("distance").alias("distance")).collect()
        means = {row.segment: row.mean for row in found}
        spare = iter(sorted(found, key=lambda row: -row.distance))
        means = np.array([means[s] if s in means else next(spare).furthest for s in range(len(centres))], float)
        full = len(found) == len(centres)
        if full and np.abs(means - centres).max() < STILL:
            break
        last, centres = centres, means
    else:
        centres = last
    placed = _placed(profiles, centres, means)
    sizes = placed.groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    return placed.join(F.broadcast(sizes), "segment").select("user_id", "segment", "size", "distance")
