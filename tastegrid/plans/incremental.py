"""Incremental maintenance: fold new rows into saved running tables.

Rows are merged in batches (a year of reviews, a day of posts).  The ids merged
with each batch are kept in a folder that the commit marker of that version
names, so rows that arrive later for a merged period are added and no row
counts twice.  Copies of a row fall into its batch, so only that batch's ids are
looked up.  A merge stopped part way commits nothing and is redone on the next
run; a run over unchanged input files returns the saved table at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.config import BROADCAST_KEY_ROWS
from tastegrid.functions.features import N_SLOTS
from tastegrid.functions.posts import utc_date
from tastegrid.operators import activity, likes, profiles
from tastegrid.operators.joins import semi_join
from tastegrid.plans.context import RecommenderData
from tastegrid.sources.store import new_run_id


def merge_sums(current: DataFrame | None, delta: DataFrame, width: int = N_SLOTS) -> DataFrame:
    """Upsert (user_id, sums, n) rows: matching users add up, new users are inserted."""
    if current is None:
        return delta
    joined = current.alias("c").join(delta.alias("d"), "user_id", "full_outer")
    zero = F.array_repeat(F.lit(0).cast("long"), width)
    sums = F.zip_with(F.coalesce("c.sums", zero), F.coalesce("d.sums", zero), lambda a, b: a + b)
    n = F.coalesce(F.col("c.n"), F.lit(0)) + F.coalesce(F.col("d.n"), F.lit(0))
    return joined.select("user_id", sums.alias("sums"), n.cast("long").alias("n"))


def merge_counts(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Upsert (hour, cell, n) rows by adding counts."""
    if current is None:
        return delta
    return (current.unionByName(delta).groupBy("hour", "cell")
            .agg(F.sum("n").cast("long").alias("n")))


def input_state(*tables: DataFrame) -> str:
    """A digest of the names, sizes and times of the files behind the tables; it changes when a file does."""
    marks = []
    for table in tables:
        seen = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        marks.append(seen.agg(F.sum(F.xxhash64(*seen.columns).cast("decimal(38,0)"))).first()[0])
    return "/".join(map(str, marks))


def fold_new_rows(ctx: RecommenderData, table: str, rows: Callable[[], DataFrame], row_id: str, state: str,
                  merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Merge the rows (row_id, batch, ...) that ``table`` hasn't counted yet, one batch at a time."""
    store = ctx.store
    if store.exists(table) and state in store.notes(f"{table}_inputs")[-1:]:
        return store.load(table)
    every = ctx.cut(rows())
    folders: dict[str, list[str]] = {}
    for note in store.notes(table):
        batch, folder = note.split(" ", 1)
        folders.setdefault(batch, []).append(folder)
    current = store.load(table) if folders else None
    for batch in sorted(r[0] for r in every.select("batch").distinct().collect()):
        new = every.where(F.col("batch") == batch)
        if batch in folders:
            new = new.join(ctx.spark.read.parquet(*folders[batch]), row_id, "left_anti")
            if new.isEmpty():
                continue
        folder = f"{store.root}/{table}/_merged_ids/{batch}-{new_run_id()}"
        new.select(row_id).write.mode("errorifexists").parquet(folder)
        current = store.save(table, merge(current, new), note=f"{batch} {folder}")
    if current is None:
        current = store.save(table, merge(None, every), note="none " + f"{store.root}/{table}/_merged_ids/none")
        every.select(row_id).write.mode("ignore").parquet(f"{store.root}/{table}/_merged_ids/none")
    store.save(f"{table}_inputs", ctx.spark.range(0), note=state)
    return current


def upsert_profile_sums(ctx: RecommenderData, table: str = "incremental_user_sums") -> DataFrame:
    """Fold reviews into saved per-user vector sums by calendar year; equals a full rebuild of the sums.

    Item vectors depend on the business listings, so other listings start a table of their own.
    Changed or withdrawn reviews are not new ones; ``corrections`` handles them.
    """
    def dated_likes() -> DataFrame:
        keys, vectors = ctx.cut(ctx.area_keys), ctx.cut(ctx.vectors)
        year = F.coalesce(F.substring("date", 1, 4), F.lit("undated")).alias("batch")
        liked = semi_join(ctx.reviews.where(F.col("stars") > ctx.like_above), keys.select("business_id"), "business_id",
                          BROADCAST_KEY_ROWS)
        dated = liked.select("review_id", "user_id", "business_id", year).distinct()
        return likes.likes_with_vectors(dated, vectors)

    listings = hashlib.md5(input_state(ctx.businesses).encode()).hexdigest()[:12]
    return fold_new_rows(ctx, f"{table}_{listings}", dated_likes, "review_id", input_state(ctx.reviews),
                         lambda current, new: merge_sums(current, profiles.vector_sums(new, ["user_id"])))


def merge_daily_counts(ctx: RecommenderData, table: str = "running_hour_counts") -> DataFrame:
    """Fold each UTC day's (hour, cell) post counts into saved running totals; equals a full count."""
    return fold_new_rows(ctx, table, lambda: ctx.clean_posts.withColumn("batch", utc_date("ts").cast("string")),
                         "post_id", input_state(ctx.geo_posts),
                         lambda current, new: merge_counts(current, activity.cell_hour_counts(new, ctx.grid)))
