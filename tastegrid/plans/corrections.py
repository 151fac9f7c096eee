"""Saved per-user vector sums that follow later corrections of the exports without a rebuild.

The sums are saved together with what they were made of: the reviews, pruned to four
columns, and the item vectors.  A correction looks up the reviews that it changes and those of
the businesses that it changes, takes away what they added to the sums and adds what they
are worth now.  Corrections state new values, not differences, so applying one again
changes nothing.

What has changed since the first export lies beside it in two small tables.  They and the sums
become current together, with the commit of the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.config import BROADCAST_KEY_ROWS
from tastegrid.operators import area, items, likes, profiles
from tastegrid.operators.joins import small_side
from tastegrid.plans.context import RecommenderData
from tastegrid.plans.incremental import merge_sums
from tastegrid.sources.store import new_run_id

TABLE = "corrected_user_sums"
REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars")


def save_export(ctx: RecommenderData) -> DataFrame:
    """Save the sums of the exports as they are, with the reviews and vectors behind them."""
    folder = f"{ctx.store.root}/{TABLE}/_sources/{new_run_id()}"
    likes.distinct_reviews(ctx.reviews).write.parquet(f"{folder}/reviews")
    ctx.vectors.write.parquet(f"{folder}/vectors")
    reviews, vectors = (ctx.spark.read.parquet(f"{folder}/{name}") for name in ("reviews", "vectors"))
    reviews.limit(0).write.parquet(f"{folder}/changed/reviews")
    vectors.limit(0).write.parquet(f"{folder}/changed/vectors")
    return ctx.store.save(TABLE, _sums(ctx, reviews, vectors), note=f"{folder} {folder}/changed")


def apply_corrections(ctx: RecommenderData, reviews: DataFrame, businesses: DataFrame, closed: DataFrame) -> DataFrame:
    """Bring the saved sums in line with corrected exports; returns (user_id, sums, n).

    ``reviews`` holds corrected or new review rows, with null stars for withdrawn ones,
    ``businesses`` corrected or new listings, and ``closed`` the business_id of listings that
    are gone.  Each id occurs in one form only; repeated rows and the rows' order play no part.
    Users whose last like goes are left out.
    """
    first, changed = ctx.store.notes(TABLE)[-1].split(" ")
    read = ctx.spark.read.parquet
    reviews = ctx.cut(likes.distinct_reviews(reviews, REVIEW_COLUMNS))
    ids = ctx.cut(businesses.select("business_id").union(closed.select("business_id")).distinct())
    keys = area.locate_restaurants(businesses, ctx.box, ctx.grid)
    corrected = items.item_vectors(area.area_records(businesses, keys)).dropDuplicates(["business_id"])
    vectors = ctx.cut(ids.join(corrected, "business_id", "left"))  # a null vector: not in the area any more

    old_vectors = ctx.cut(_override(read(f"{first}/vectors"), read(f"{changed}/vectors"), "business_id"))
    new_vectors = _override(old_vectors, vectors, "business_id")
    saved = _override(read(f"{first}/reviews"), read(f"{changed}/reviews"), "review_id")
    marked = (saved.join(_marked(reviews.select("review_id"), "restated"), "review_id", "left")
              .join(_marked(ids, "moved"), "business_id", "left").where("restated or moved"))
    before = ctx.cut(marked.select(*REVIEW_COLUMNS, "restated"))
    after = before.where("restated is null").drop("restated").unionByName(reviews)

    gone = _sums(ctx, before, old_vectors).select(
        "user_id", F.transform("sums", lambda s: -s).alias("sums"), (-F.col("n")).alias("n"))
    change = merge_sums(gone, _sums(ctx, after, new_vectors))
    sums = merge_sums(ctx.store.load(TABLE), change).where("n > 0")

    folder = f"{ctx.store.root}/{TABLE}/_sources/{new_run_id()}"
    _override(read(f"{changed}/reviews"), reviews, "review_id").write.parquet(f"{folder}/reviews")
    _override(read(f"{changed}/vectors"), vectors, "business_id").write.parquet(f"{folder}/vectors")
    return ctx.store.save(TABLE, sums, note=f"{first} {folder}")


def _sums(ctx: RecommenderData, reviews: DataFrame, vectors: DataFrame) -> DataFrame:
    liked = reviews.where(F.col("stars") > ctx.like_above).select("user_id", "business_id")
    return profiles.user_vector_sums(liked, vectors.where("vector is not null"))


def _marked(ids: DataFrame, name: str) -> DataFrame:
    return small_side(ids.withColumn(name, F.lit(True)), BROADCAST_KEY_ROWS)


def _override(rows: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """``rows`` with those that ``newer`` has too replaced, and its others added."""
    return rows.join(small_side(newer.select(key), BROADCAST_KEY_ROWS), key, "left_anti").unionByName(newer.select(rows.columns))
