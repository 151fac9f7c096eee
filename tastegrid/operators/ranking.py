"""Recommendation lists: profile match, crowding penalty and top-k cut."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.config import BROADCAST_VECTOR_ROWS, DIVISOR, TOP_K
from tastegrid.functions.features import N_SLOTS
from tastegrid.operators.joins import small_side
from tastegrid.operators.scoring import Variant, all_pair_dots, top_k_items
from tastegrid.operators.ordering import ordered_positions


def candidates_with_counts(vectors: DataFrame, area_keys: DataFrame, counts_by_cell: DataFrame,
                           n_counts: int) -> DataFrame:
    """(business_id, vector, counts array<bigint>[n_counts]): items with their cell's post counts.

    ``counts_by_cell`` is (cell, counts), at most one row per grid cell, a
    proven bound, so it is broadcast; items in cells without a row get zeros.
    """
    keyed = vectors.join(area_keys.select("business_id", "cell"), "business_id", "inner")
    joined = keyed.join(F.broadcast(counts_by_cell.select("cell", "counts")), "cell", "left")
    zeros = F.array_repeat(F.lit(0).cast("long"), n_counts)
    return joined.select("business_id", "vector", F.coalesce("counts", zeros).alias("counts"))


def single_hour_counts(at_hour: DataFrame) -> DataFrame:
    """(cell, counts[1]) from (cell, n)."""
    return at_hour.select("cell", F.array(F.col("n").cast("long")).alias("counts"))


def _with_score(ranked: DataFrame, divisor: int) -> DataFrame:
    denom = F.col("n") * F.lit(divisor if divisor else 1)
    return ranked.withColumn("score", (F.col("key") / denom).cast("double"))


def recommend_adjusted(users: DataFrame, candidates: DataFrame, k: int = TOP_K, divisor: int = DIVISOR,
                       n_users: int | None = None, n_items: int | None = None) -> DataFrame:
    """(user_id, rank, business_id, score): each user's k best items after the crowding penalty.

    ``users`` is (user_id, sums, n); ``candidates`` is (business_id, vector,
    counts[1]).  key = divisor * (s . v) - n * c, ties by business_id; the
    reported score is key / (divisor * n) = profile . v - c / divisor.
    """
    ranked = top_k_items(users, candidates, k, [Variant(0, int(divisor), 0)], N_SLOTS, n_counts=1,
                         n_users=n_users, n_items=n_items)
    return _with_score(ranked, divisor).select("user_id", "rank", "business_id", "score")


def recommend_top_k(users: DataFrame, vectors: DataFrame, k: int = TOP_K,
                    n_users: int | None = None, n_items: int | None = None) -> DataFrame:
    """(user_id, rank, business_id, score): each user's k best items by profile match alone."""
    ranked = top_k_items(users, vectors, k, [Variant(0, 0)], N_SLOTS, n_users=n_users, n_items=n_items)
    return _with_score(ranked, 0).select("user_id", "rank", "business_id", "score")


def recommend_all_hours(users: DataFrame, candidates24: DataFrame, k: int = TOP_K, divisor: int = DIVISOR,
                        n_users: int | None = None, n_items: int | None = None) -> DataFrame:
    """(hour, user_id, rank, business_id, score) for all 24 hours from one set of dot products."""
    variants = [Variant(h, int(divisor), h) for h in range(24)]
    ranked = top_k_items(users, candidates24, k, variants, N_SLOTS, n_counts=24,
                         n_users=n_users, n_items=n_items)
    return (_with_score(ranked, divisor)
            .select(F.col("variant").alias("hour"), "user_id", "rank", "business_id", "score"))


def score_all_pairs(users: DataFrame, vectors: DataFrame,
                    n_users: int | None = None, n_items: int | None = None) -> DataFrame:
    """(user_id, business_id, score) for every user and item: profile . vector."""
    dots = all_pair_dots(users.select("user_id", "sums", "n"), vectors, "sums", N_SLOTS,
                         n_users=n_users, n_items=n_items)
    return dots.select("user_id", "business_id", (F.col("dot") / F.col("n")).alias("score"))


def rank_for_profile(probes: DataFrame, vectors: DataFrame, checkpoint, tolerance_digits: int = 9) -> DataFrame:
    """(profile_id, business_id, score, rank): every item ranked for each supplied profile.

    Weights beyond the 78 slots are ignored and missing ones count 0.  Scores
    equal to ``tolerance_digits`` decimals tie and fall back to business_id.
    Ranks come from a range-partitioned ordering, so a profile's items are
    never gathered into one task.
    """
    users = probes.select(F.col("profile_id").cast("string").alias("user_id"),
                          F.col("weights"), F.lit(1).cast("long").alias("n"))
    dots = all_pair_dots(users, vectors, "weights", N_SLOTS)
    scored = dots.select(F.col("user_id").cast("long").alias("profile_id"), "business_id",
                         F.col("dot").alias("score"),
                         F.round("dot", tolerance_digits).alias("rounded"))
    ranked = ordered_positions(scored, ["profile_id"], [F.col("rounded").desc(), F.col("business_id").asc()],
                               checkpoint)
    return ranked.select("profile_id", "business_id", "score", F.col("position").cast("int").alias("rank"))


def recommendation_reasons(lists: DataFrame, users: DataFrame, vectors: DataFrame, top: int = 3) -> DataFrame:
    """(user_id, rank, reason, business_id, slot, share): the features that speak most for each recommendation.

    These are the features of the item that the largest shares of the user's likes have,
    ties by slot.  A recommendation that shares none with the likes has no rows.
    """
    joined = (lists.select("user_id", "rank", "business_id").join(users.select("user_id", "sums", "n"), "user_id")
              .join(small_side(vectors.select("business_id", "vector"), BROADCAST_VECTOR_ROWS), "business_id"))
    slots = F.transform("sums", lambda s, i: F.struct((-s).alias("less"), i.alias("slot")))
    shared = F.filter(slots, lambda x: (x["less"] < 0) & (F.get("vector", x["slot"]) == 1))
    reasons = joined.select("user_id", "rank", "business_id", "n",
                            F.posexplode(F.slice(F.array_sort(shared), 1, top)).alias("at", "why"))
    return reasons.select("user_id", "rank", (F.col("at") + 1).alias("reason"), "business_id",
                          F.col("why.slot").alias("slot"), (-F.col("why.less") / F.col("n")).alias("share"))
