"""User preference profiles: slot-wise sums and means of liked item vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.config import BROADCAST_VECTOR_ROWS, MORE_THAN
from tastegrid.functions.features import N_SLOTS
from tastegrid.operators.likes import active_user_likes, active_users, likes_with_vectors


def vector_sums(rows: DataFrame, key: str | list[str] = "user_id", vector: str = "vector",
                width: int = N_SLOTS) -> DataFrame:
    """(key, sums array<bigint>, n): slot-wise sums and row counts per key.

    One sum per slot keeps the aggregation in code-generated hash
    aggregation with a map-side partial step, so a user with a huge number
    of likes never reaches one task as raw rows.  Shorter vectors count as
    zero-padded.
    """
    sums = [F.coalesce(F.sum(F.get(F.col(vector), i)), F.lit(0)).cast("long").alias(f"s{i}")
            for i in range(width)]
    keys = [key] if isinstance(key, str) else list(key)
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *sums)
    return agg.select(*keys, F.array(*[F.col(f"s{i}") for i in range(width)]).alias("sums"), "n")


def user_vector_sums(likes: DataFrame, vectors: DataFrame,
                     max_broadcast_rows: int = BROADCAST_VECTOR_ROWS) -> DataFrame:
    """(user_id, sums, n) over every user's likes of vectorised items."""
    return vector_sums(likes_with_vectors(likes, vectors, max_broadcast_rows))


def profiles_from_sums(sums: DataFrame, n: str = "n") -> DataFrame:
    """Adds ``profile``: each slot sum divided by the like count."""
    return sums.withColumn("profile", F.transform("sums", lambda s: s / F.col(n)))


def active_sums(sums: DataFrame, more_than: int = MORE_THAN) -> DataFrame:
    """Users with more than ``more_than`` likes."""
    return sums.where(F.col("n") > F.lit(more_than))


def active_user_sums(likes: DataFrame, vectors: DataFrame, more_than: int = MORE_THAN) -> DataFrame:
    """(user_id, sums, n) of users with more than ``more_than`` likes of vectorised items.

    The likes are counted first, so those of the many less active users never meet the
    vectors.  ``likes`` is read twice and should be a saved table.
    """
    active = active_users(likes_with_vectors(likes, vectors).select("user_id"), more_than)
    return user_vector_sums(active_user_likes(likes, active), vectors)


def build_user_profiles(sums: DataFrame, more_than: int = MORE_THAN) -> DataFrame:
    """(user_id, n_likes, profile, sums) of users with more than ``more_than`` likes."""
    active = profiles_from_sums(active_sums(sums, more_than))
    return active.select("user_id", F.col("n").alias("n_likes"), "profile", "sums")


def profile_drift(likes: DataFrame, vectors: DataFrame, since, more_than: int = MORE_THAN) -> DataFrame:
    """(user_id, n_likes, n_recent, drift) of users with more than ``more_than`` likes.

    ``likes`` carries ``day``; a like is recent when its day is later than ``since``.
    ``drift`` is the Euclidean distance between the profile of the recent likes and that
    of all likes, null without recent likes.
    """
    recent = F.coalesce(F.col("day") > F.lit(since).cast("date"), F.lit(False))
    marked = likes_with_vectors(likes.select("user_id", "business_id", recent.alias("recent")), vectors)
    halves = (vector_sums(marked, ["user_id", "recent"]).groupBy("user_id").pivot("recent", [True, False])
              .agg(F.first("sums").alias("sums"), F.first("n").alias("n")))
    new, n_new = F.col("true_sums"), F.coalesce("true_n", F.lit(0))
    n_all = n_new + F.coalesce("false_n", F.lit(0))
    none = F.array_repeat(F.lit(0).cast("long"), N_SLOTS)
    sums = F.zip_with(F.coalesce(new, none), F.coalesce("false_sums", none), lambda a, b: a + b)
    active = halves.select("user_id", n_all.alias("n_likes"), n_new.alias("n_recent"), new.alias("new"),
                           sums.alias("sums")).where(F.col("n_likes") > more_than)
    gaps = F.zip_with("new", "sums", lambda a, b: F.pow(a / F.col("n_recent") - b / F.col("n_likes"), F.lit(2.0)))
    drift = F.when(F.col("n_recent") > 0, F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)))
    return active.select("user_id", "n_likes", "n_recent", drift.alias("drift"))
