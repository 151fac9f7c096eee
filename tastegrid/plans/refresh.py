"""Rebuild every study-area table and the recommendation table in one rerunnable run.

All tables of a run share one run id.  Each is committed only after it is fully
written.  A manifest that names the run and its activity threshold comes last, and
jobs that serve from saved tables take all of them from one such run.  A run stopped
part way leaves no manifest, so the tables before it stay in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.config import RESTAURANT_CATEGORY
from tastegrid.functions.geo import grid_cell, in_box
from tastegrid.operators import activity, items, likes, profiles, ranking
from tastegrid.plans.context import RecommenderData
from tastegrid.sources.store import new_run_id

MANIFEST = "complete_refreshes"


def stage_counts(ctx: RecommenderData) -> DataFrame:
    """Rows left after the category, box and grid stages, counted in one pass."""
    b = ctx.businesses
    is_rest = F.coalesce(F.array_contains("categories", F.lit(RESTAURANT_CATEGORY)), F.lit(False))
    in_b = is_rest & in_box("latitude", "longitude", ctx.box)
    on_grid = in_b & (grid_cell("latitude", "longitude", ctx.grid) >= 0)
    row = b.agg(F.count(F.lit(1)).alias("businesses"),
                F.sum(is_rest.cast("long")).alias("restaurants"),
                F.sum(in_b.cast("long")).alias("in_box"),
                F.sum(on_grid.cast("long")).alias("in_grid"))
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("n"))
        for name in ("businesses", "restaurants", "in_box", "in_grid")])).alias("s")).select("s.*")


def locate(ctx: RecommenderData, run_id: str) -> DataFrame:
    """Save the study-area key list (business_id, cell) and the stage counts."""
    ctx.store.save("locate_stage_counts", stage_counts(ctx), run_id)
    return ctx.store.save("area_keys", ctx.area_keys, run_id)


def encode(ctx: RecommenderData, run_id: str) -> DataFrame:
    """Save item vectors; unknown categorical values are set aside for review."""
    ctx.store.save("attribute_violations", items.attribute_value_violations(ctx.area_records), run_id)
    return ctx.store.save("item_vectors", ctx.vectors, run_id)


def build_profiles(ctx: RecommenderData, keys: DataFrame, vectors: DataFrame, run_id: str):
    """Save in-area likes and the active users' profiles (with their integer sums)."""
    saved_likes = ctx.store.save("in_area_likes", likes.in_area_likes(ctx.reviews, keys, ctx.like_above), run_id)
    sums = profiles.active_user_sums(saved_likes, vectors, ctx.more_than)
    saved_profiles = ctx.store.save("user_profiles", profiles.build_user_profiles(sums, ctx.more_than), run_id)
    return saved_likes, saved_profiles


def count_posts(ctx: RecommenderData, run_id: str) -> DataFrame:
    """Save cleaned posts, their quarantine and the hour-by-cell counts (partitioned by hour)."""
    ctx.store.save("rejected_posts", activity.rejected_posts(ctx.geo_posts), run_id)
    clean = ctx.store.save("clean_posts", ctx.clean_posts, run_id)
    return ctx.store.save("cell_hour_counts", activity.cell_hour_counts(clean, ctx.grid), run_id,
                          partition_by=["hour"])


def rank(ctx: RecommenderData, keys: DataFrame, vectors: DataFrame, user_profiles: DataFrame,
         counts: DataFrame) -> DataFrame:
    """Crowding-adjusted lists from saved keys, vectors, profiles and counts."""
    users = user_profiles.select("user_id", "sums", F.col("n_likes").alias("n"))
    at_hour = activity.posts_at_hour(counts, ctx.hour)
    candidates = ranking.candidates_with_counts(vectors, keys, ranking.single_hour_counts(at_hour), 1)
    return ranking.recommend_adjusted(users, candidates, ctx.k, ctx.divisor,
                                      n_users=users.count(), n_items=vectors.count())


def refresh(ctx: RecommenderData, run_id: str | None = None) -> DataFrame:
    """Run every stage and atomically replace the recommendation table; returns it."""
    run_id = run_id or new_run_id()
    keys = locate(ctx, run_id)
    vectors = encode(ctx, run_id)
    _, user_profiles = build_profiles(ctx, keys, vectors, run_id)
    counts = count_posts(ctx, run_id)
    recs = ctx.store.save("recommendations", rank(ctx, keys, vectors, user_profiles, counts), run_id)
    ctx.store.save(MANIFEST, ctx.spark.range(0), run_id, note=str(ctx.more_than))
    return recs


def saved_tables(ctx: RecommenderData, *names: str) -> list[DataFrame]:
    """Tables of the newest complete refresh with this activity threshold; one is run first if there is none."""
    def complete() -> list[str]:
        return [run_id for run_id, note in ctx.store.runs(MANIFEST) if note == str(ctx.more_than)]

    if not complete():
        refresh(ctx)
    return [ctx.store.load(name, complete()[-1]) for name in names]
