"""Runnable streaming jobs over the collected-post table of a data folder.

The post table is consumed as a stream.  A micro-batch takes all files that have
arrived, up to a bound in bytes, so a backlog of many small files costs few batches.
Sinks and checkpoints live at stable places under the session's shared folder, so
running a job again resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators import ranking
from tastegrid.plans import refresh as refresh_plan
from tastegrid.plans.context import RecommenderData
from tastegrid.streaming import posts as sp

POSTS = "geo_posts.parquet"
BYTES_PER_BATCH = 1 << 30


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table as a stream: a folder of part files by its path, a single file by its name in the parent."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{POSTS}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return sp.read_post_stream(spark, f"{data_dir}/{POSTS}", bytes_per_trigger=BYTES_PER_BATCH)
    return sp.read_post_stream(spark, data_dir, POSTS, bytes_per_trigger=BYTES_PER_BATCH)


def _base(ctx: RecommenderData, name: str) -> str:
    return f"{ctx.work_dir}/streams/{name}"


def geo_post_stream_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in the city box, each post once, appended to a checkpointed sink."""
    ctx = RecommenderData(spark, data_dir)
    base = _base(ctx, "in_box_posts")
    sp.run_to_end(sp.start_in_box_filter(_feed(spark, data_dir), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").drop("arrived")


def live_cell_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post counts per hour window and cell, late posts up to two hours counted."""
    ctx = RecommenderData(spark, data_dir)
    base = _base(ctx, "cell_hour_windows")
    sp.run_to_end(sp.start_window_counts(_feed(spark, data_dir), f"{base}/windows", f"{base}/checkpoint",
                                         finished_path=f"{base}/finished"))
    return sp.current_window_counts(spark, f"{base}/windows")


def post_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned posts archived by event day, exactly once; bad rows to a quarantine sink."""
    ctx = RecommenderData(spark, data_dir)
    base = _base(ctx, "post_archive")
    sp.run_to_end(*sp.start_archive(_feed(spark, data_dir), f"{base}/archive", f"{base}/quarantine",
                                    f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/archive").select("post_id", "ts", "latitude", "longitude", "day")


def start_live_recommendations(ctx: RecommenderData, posts: DataFrame, base: str, available_now: bool = True):
    """Re-rank every active user's list after each batch, penalising the newest hour's busy cells.

    The saved profiles, item vectors and area keys come from the last complete refresh.
    Each batch brings the window counts up to date, takes the newest hour's per-cell
    counts from them and commits a new version of the ``live_recommendations`` table
    tagged with that window.
    """
    profiles, vectors, keys = refresh_plan.saved_tables(ctx, "user_profiles", "item_vectors", "area_keys")
    users = profiles.select("user_id", "sums", F.col("n_likes").alias("n"))
    n_users, n_items = users.count(), vectors.count()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sp.update_window_counts(batch, f"{base}/windows")
        latest = sp.current_window_counts(ctx.spark, f"{base}/windows")
        newest = latest.agg(F.max("window_start")).first()[0]
        if newest is None:
            return
        at_hour = latest.where(F.col("window_start") == F.lit(newest)).select("cell", "n")
        cands = ranking.candidates_with_counts(vectors, keys, ranking.single_hour_counts(at_hour), 1)
        recs = ranking.recommend_adjusted(users, cands, ctx.k, ctx.divisor, n_users, n_items)
        ctx.store.save("live_recommendations",
                       recs.withColumn("window_start", F.lit(newest)).withColumn("batch_id", F.lit(batch_id)))

    writer = sp.on_time_posts(posts, ctx.grid).writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", f"{base}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def live_crowding_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest live lists: (window_start, user_id, rank, business_id, score)."""
    ctx = RecommenderData(spark, data_dir)
    base = _base(ctx, "live_recommendations")
    sp.run_to_end(start_live_recommendations(ctx, _feed(spark, data_dir), base))
    return ctx.store.load("live_recommendations").select("window_start", "user_id", "rank", "business_id", "score")
