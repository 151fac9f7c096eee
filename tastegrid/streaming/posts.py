"""Streaming jobs over collected posts.

The feed is read with Structured Streaming from a folder of Parquet files
(new files are new arrivals).  Re-deliveries are identical rows, so a copy has
the same day as its first delivery.  The post sinks are partitioned by day and
take from each micro-batch the posts that its days don't hold yet: no post is
too late, no copy enters twice, and no state grows with the feed.  Every sink
has a checkpoint, so a stopped query resumes where it left off with neither
loss nor duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.config import CITY_BOX, CITY_GRID, BoundingBox, Grid
from tastegrid.functions.geo import grid_cell, in_box
from tastegrid.functions.posts import (latitude, longitude, parse_created_at, point_valid, utc_date,
                                       utc_hour_start)
from tastegrid.sources.raw import GEO_POST_SCHEMA

HOUR_MICROS = 3_600_000_000
# Posts of a day that go to one task and file; a day with more gets several.
POSTS_PER_FILE = 250_000


def read_post_stream(spark: SparkSession, folder: str, file_filter: str | None = None,
                     files_per_trigger: int | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """The post feed as a stream from the Parquet files in ``folder``.

    Each micro-batch takes all files that have arrived, or as many as the given limit allows.
    """
    reader = spark.readStream.schema(GEO_POST_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(folder)


def add_new_posts(batch: DataFrame, path: str, day: str) -> list:
    """Append the batch's posts that ``path``, partitioned by ``day``, doesn't hold yet; returns the batch's days.

    Only the days that occur in the batch are read.  A batch that is replayed
    after a failure finds its posts there and adds nothing.  Posts are ordered
    by day before they are written, so a day gets few files however many tasks there are.
    """
    batch = batch.persist()
    sizes = batch.groupBy(day).count().collect()
    days = [r[0] for r in sizes]
    new = batch
    if _exists(batch.sparkSession, path):
        held = batch.sparkSession.read.parquet(path).where(F.col(day).isin(days)).select("post_id")
        new = batch.join(held, "post_id", "left_anti").select(batch.columns)
    if days:
        files = len(days) + sum(r[1] for r in sizes) // POSTS_PER_FILE
        new.dropDuplicates(["post_id"]).repartitionByRange(files, day, "post_id") \
            .write.mode("append").partitionBy(day).parquet(path)
    batch.unpersist()
    return days


def _start_daily_sink(posts: DataFrame, path: str, day: str, checkpoint: str, available_now: bool):
    writer = posts.writeStream.foreachBatch(lambda batch, _: add_new_posts(batch, path, day)) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def in_box_posts(posts: DataFrame, box: BoundingBox = CITY_BOX) -> DataFrame:
    """(post_id, created_at, latitude, longitude, ingested_at, arrived) of posts in the box; arrived is the UTC day."""
    located = posts.where(point_valid("coordinates")).select(
        "post_id", "created_at", latitude("coordinates").alias("latitude"),
        longitude("coordinates").alias("longitude"), "ingested_at")
    return located.where(in_box("latitude", "longitude", box)).withColumn("arrived", utc_date("ingested_at"))


def clean_post_stream(posts: DataFrame) -> DataFrame:
    """Valid posts with ts, location and UTC day."""
    ts = parse_created_at("created_at")
    valid = posts.withColumn("ts", ts).where(F.col("ts").isNotNull() & point_valid("coordinates"))
    return valid.select("post_id", "ts", latitude("coordinates").alias("latitude"),
                          longitude("coordinates").alias("longitude"), utc_date("ts").alias("day"))


def rejected_post_stream(posts: DataFrame) -> DataFrame:
    """Posts that cannot be used, with a reason, for the quarantine sink."""
    ts = parse_created_at("created_at")
    reason = (F.when(ts.isNull(), F.lit("bad_time")).when(~point_valid("coordinates"), F.lit("no_point")))
    return posts.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("post_id", "created_at", "coordinates", "ingested_at", "reason")


def on_time_posts(posts: DataFrame, grid: Grid = CITY_GRID, allowed_lateness_hours: int = 2) -> DataFrame:
    """(post_id, window_start, cell, day) of in-grid posts that arrived in time for their UTC hour.

    A post is in time when ingested_at <= window end + allowed lateness.  That depends on the
    post alone, so files may be read in any order.
    """
    parsed = posts.withColumn("ts", parse_created_at("created_at")).where(point_valid("coordinates"))
    cell = grid_cell(latitude("coordinates"), longitude("coordinates"), grid)
    # The start of the oldest window that still takes posts.  Comparing ts itself with it, once,
    # keeps the filter from parsing created_at again for every use of the window.
    arrived = F.unix_micros("ingested_at") + F.lit(HOUR_MICROS - 1)
    oldest = arrived - F.pmod(arrived, F.lit(HOUR_MICROS)) - F.lit((allowed_lateness_hours + 1) * HOUR_MICROS)
    in_time = parsed.where((cell >= 0) & (F.unix_micros("ts") >= oldest))
    on_time = in_time.select("post_id", utc_hour_start("ts").alias("window_start"), cell.alias("cell"))
    return on_time.select("post_id", "window_start", "cell", utc_date("window_start").alias("day"))


def _write_days(counts: DataFrame, path: str, n_days: int) -> None:
    """Replace the ``n_days`` days that ``counts`` holds and leave all others.

    A day has at most 24 counts for each grid cell, so it goes to one task and file.
    """
    counts.repartition(n_days, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def update_window_counts(batch: DataFrame, path: str) -> None:
    """Add a micro-batch of on-time posts and count the windows of its days anew.

    Only those days are read and written.  A batch that is replayed after a failure adds no
    post twice and leaves the same counts.
    """
    days = add_new_posts(batch, f"{path}/posts", "day")
    if days:
        held = batch.sparkSession.read.parquet(f"{path}/posts").where(F.col("day").isin(days))
        _write_days(held.groupBy("window_start", "cell", "day").agg(F.count(F.lit(1)).alias("n")),
                    f"{path}/counts", len(days))


def start_window_counts(posts: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                        grid: Grid = CITY_GRID, finished_path: str | None = None,
                        allowed_lateness_hours: int = 2):
    """Keep the posts per UTC hour window and grid cell current under ``path``.

    The query holds no state of its own; posts and counts lie in tables partitioned by day.
    With ``finished_path``, windows that have closed are kept there with their final count.
    """
    def write_batch(batch: DataFrame, _: int) -> None:
        update_window_counts(batch, path)
        if finished_path:
            save_finished_windows(batch.sparkSession, path, finished_path, allowed_lateness_hours)

    writer = on_time_posts(posts, grid, allowed_lateness_hours).writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def save_finished_windows(spark: SparkSession, path: str, finished_path: str, allowed_lateness_hours: int = 2) -> None:
    """Bring the table of closed windows up to date; only days with a new or changed window are written.

    A window is closed once there are posts for one that starts lateness + 1 hours after it.  If older files
    turn up later all the same, its count is corrected.
    """
    counts = current_window_counts(spark, path).withColumn("day", utc_date("window_start"))
    newest = counts.agg(F.max(F.unix_micros("window_start"))).first()[0]
    if newest is None:
        return
    horizon = F.timestamp_micros(F.lit(newest - (allowed_lateness_hours + 1) * HOUR_MICROS))
    closed = changed = counts.where(F.col("window_start") <= horizon)
    if _exists(spark, finished_path):
        changed = closed.join(spark.read.parquet(finished_path), ["window_start", "cell", "n"], "left_anti")
    days = [r[0] for r in changed.select("day").distinct().collect()]
    if days:
        _write_days(closed.where(F.col("day").isin(days)), finished_path, len(days))


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def current_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """(window_start, cell, n) of every window with posts so far."""
    if not _exists(spark, f"{path}/counts"):
        return spark.createDataFrame([], "window_start timestamp, cell int, n long")
    return spark.read.parquet(f"{path}/counts").select("window_start", "cell", "n")


def start_in_box_filter(posts: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                        box: BoundingBox = CITY_BOX):
    """Append in-box posts, each once, to a checkpointed Parquet sink."""
    return _start_daily_sink(in_box_posts(posts, box), out_path, "arrived", checkpoint, available_now)


def start_archive(posts: DataFrame, archive_path: str, quarantine_path: str, checkpoint_dir: str,
                  available_now: bool = True):
    """Two queries on one feed: the day-partitioned archive and the quarantine of bad rows."""
    archive = _start_daily_sink(clean_post_stream(posts), archive_path, "day", f"{checkpoint_dir}/archive",
                                available_now)
    quarantine = rejected_post_stream(posts).writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    if available_now:
        quarantine = quarantine.trigger(availableNow=True)
    return archive, quarantine.start(quarantine_path)


def run_to_end(*queries) -> None:
    """Wait for available-now queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
