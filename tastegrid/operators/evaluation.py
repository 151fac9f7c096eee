"""Holdout evaluation: seeded split, train profiles, hits and recall at k."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.config import SPLIT_BUCKETS, SPLIT_SALT, TEST_BUCKET
from tastegrid.functions.hashing import hash_bucket


def holdout_split(likes: DataFrame, salt: str = SPLIT_SALT, buckets: int = SPLIT_BUCKETS,
                  test_bucket: int = TEST_BUCKET) -> DataFrame:
    """Adds ``side`` ('train' or 'test') from a seeded hash of review_id.

    The hash depends only on the row's key, so the split is the same under
    any partitioning or order.
    """
    side = F.when(hash_bucket(salt, "review_id", buckets) == test_bucket, F.lit("test")).otherwise(F.lit("train"))
    return likes.withColumn("side", side)


def holdout_hits(test: DataFrame, lists: DataFrame, ks, on=("user_id", "business_id")) -> DataFrame:
    """(review_id, user_id, business_id, k, hit) for each test like and each k.

    ``lists`` is (user_id, business_id, rank) with each item once per user,
    so the left join never multiplies test rows; a user without a list
    scores 0.  With ``on=("business_id",)`` one list serves all users.
    """
    ks_col = F.array(*[F.lit(int(k)) for k in ks])
    joined = test.join(lists.select(*on, "rank"), list(on), "left")
    return (joined.select("review_id", "user_id", "business_id", "rank", F.explode(ks_col).alias("k"))
            .withColumn("hit", F.coalesce((F.col("rank") <= F.col("k")).cast("int"), F.lit(0)))
            .drop("rank"))


def recall_by_user(hits: DataFrame, group=("k",)) -> DataFrame:
    """(user_id, *group, n_test, hits, recall): share of a user's test likes found in the list."""
    agg = hits.groupBy("user_id", *group).agg(F.count(F.lit(1)).alias("n_test"),
                                              F.sum("hit").cast("long").alias("hits"))
    return agg.withColumn("recall", (F.col("hits") / F.col("n_test")).cast("double"))


def at_least(hits: str, n_test: str, threshold: float):
    """hits / n_test >= threshold compared exactly, as fractions (so 1/10 passes 0.1)."""
    frac = Fraction(str(threshold))
    return F.col(hits) * F.lit(frac.denominator) >= F.col(n_test) * F.lit(frac.numerator)


def for_every_case(counts: DataFrame, cases: list[tuple], group: tuple[str, ...], zeros: tuple[str, ...]) -> DataFrame:
    """``counts`` with one row for every case, also where no user has a test like; ``zeros`` are 0 there."""
    fixed = counts.sparkSession.createDataFrame(cases, ", ".join(f"{g} {counts.schema[g].dataType.simpleString()}"
                                                                 for g in group))
    joined = fixed.join(counts, list(group), "left")
    return joined.select(*[F.coalesce(c, F.lit(0)).alias(c) if c in zeros else c for c in counts.columns])


def recall_threshold_counts(recalls: DataFrame, thresholds=(0.1, 0.2), group=("k",)) -> DataFrame:
    """(*group, threshold, users, of): users whose recall reaches each threshold."""
    per = [F.struct(F.lit(float(t)).alias("threshold"),
                    F.sum(at_least("hits", "n_test", t).cast("long")).alias("users"))
           for t in thresholds]
    agg = recalls.groupBy(*group).agg(F.count(F.lit(1)).alias("of"), F.array(*per).alias("t"))
    return (agg.select(*group, "of", F.explode("t").alias("t"))
            .select(*group, "t.threshold", F.coalesce("t.users", F.lit(0)).cast("long").alias("users"),
                    F.col("of").cast("long").alias("of")))


def recall_summary(recalls: DataFrame, group=("k",)) -> DataFrame:
    """(*group, users, pass_01, pass_02, mean_recall) over users with test likes."""
    return recalls.groupBy(*group).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(at_least("hits", "n_test", 0.1).cast("long")).alias("pass_01"),
        F.sum(at_least("hits", "n_test", 0.2).cast("long")).alias("pass_02"),
        F.avg("recall").alias("mean_recall"))


def recall_error_bars(recalls: DataFrame, ks=(100, 200), resamples: int = 4000, bins: int = 2000, seed: int = 1) -> DataFrame:
    """(k, users, mean_recall, low, high): mean recall with its 95% bootstrap interval.

    A resample draws as many users as there are, with replacement.  How often it draws each recall is a
    multinomial count, so users are first counted by their recall, in ``bins`` steps, and only these
    counts, whatever the number of users, are resampled.  The same input gives the same result in any order.
    """
    value = F.col("recall").cast("decimal(28,18)")
    counts = (recalls.groupBy("k", F.floor(F.col("recall") * bins).alias("bin"))
              .agg(F.count("*").alias("users"), F.sum(value).alias("total")).where(F.col("k").isin(*ks)).collect())
    rows = []
    for k in ks:
        own = sorted((r.bin, r.users, float(r.total)) for r in counts if r.k == k)
        if not own:
            rows.append((k, 0, None, None, None))
            continue
        _, users, total = (np.array(column) for column in zip(*own))
        n = int(users.sum())
        mean = float(sum(r.total for r in counts if r.k == k)) / n
        draws = np.random.default_rng(seed).multinomial(n, users / n, size=resamples)
        off = np.sort(draws @ (total / users - mean)) / n
        low, high = (mean + float(np.quantile(off, q)) for q in (0.025, 0.975))
        rows.append((k, n, mean, low, high))
    return recalls.sparkSession.createDataFrame(rows, "k int, users long, mean_recall double, low double, high double")
