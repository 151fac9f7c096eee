"""Crowding signal: cleaned geotagged posts counted per hour of day and grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.config import BROADCAST_KEY_ROWS, CITY_GRID, DIVISOR, HOUR, Grid
from tastegrid.functions.geo import grid_cell
from tastegrid.functions.posts import (latitude, longitude, parse_created_at, point_valid, utc_date, utc_day_number,
                                       utc_hour, utc_hour_start)
from tastegrid.operators.joins import small_side
from tastegrid.operators.nearby import great_circle, with_bin, with_near_bins


def parsed_posts(raw: DataFrame) -> DataFrame:
    """Raw posts with ``ts`` (null when unparseable) and a validity flag."""
    return (raw
            .withColumn("ts", parse_created_at("created_at"))
            .withColumn("has_point", point_valid("coordinates"))
            .withColumn("latitude", F.when(F.col("has_point"), latitude("coordinates")))
            .withColumn("longitude", F.when(F.col("has_point"), longitude("coordinates"))))


def clean_geo_posts(raw: DataFrame) -> DataFrame:
    """(post_id, ts, latitude, longitude): valid posts, each post_id once.

    A re-delivered post is an identical copy, so ``distinct`` over the
    kept columns leaves each post once (as a hash aggregation).
    """
    valid = parsed_posts(raw).where(F.col("ts").isNotNull() & F.col("has_point"))
    return valid.select("post_id", "ts", "latitude", "longitude").distinct()


def rejected_posts(raw: DataFrame) -> DataFrame:
    """Rows that cannot become posts, with a reason, for a quarantine table."""
    p = parsed_posts(raw)
    reason = (F.when(F.col("ts").isNull(), F.lit("bad_time"))
              .when(~F.col("has_point"), F.lit("no_point")))
    return (p.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("post_id", "created_at", "coordinates", "ingested_at", "reason"))


def cell_hour_counts(clean: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """(hour, cell, n): posts per UTC hour of day and grid cell, off-grid posts dropped."""
    located = clean.select(utc_hour("ts").alias("hour"),
                           grid_cell("latitude", "longitude", grid).alias("cell"))
    return (located.where(F.col("cell") >= 0)
            .groupBy("hour", "cell").agg(F.count(F.lit(1)).alias("n")))


def weekly_cell_hour_counts(clean: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """(week_start, hour, cell, n): in-grid posts per UTC week (from Monday), hour of day and cell.

    Comparing weeks shows whether a cell's crowding at an hour is stable
    enough to use as a penalty.
    """
    day = utc_date("ts")
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    located = clean.select(monday.alias("week_start"), utc_hour("ts").alias("hour"),
                           grid_cell("latitude", "longitude", grid).alias("cell"))
    return (located.where(F.col("cell") >= 0)
            .groupBy("week_start", "hour", "cell").agg(F.count(F.lit(1)).alias("n")))


def posts_at_hour(counts: DataFrame, hour: int = HOUR) -> DataFrame:
    """(cell, n) for one hour of day."""
    return counts.where(F.col("hour") == F.lit(hour)).select("cell", "n")


def preview_hour_counts(counts: DataFrame, hour: int = HOUR, n: int = 100) -> DataFrame:
    """A repeatable first page: the first ``n`` cells of one hour, by cell."""
    return posts_at_hour(counts, hour).orderBy("cell").limit(n)


def item_activity(area_keys: DataFrame, at_hour: DataFrame) -> DataFrame:
    """(business_id, cell, n) for items in cells that have posts.

    The per-cell counts have at most one row per grid cell, a proven bound,
    so they are broadcast.
    """
    return area_keys.select("business_id", "cell").join(F.broadcast(at_hour), "cell", "inner") \
        .select("business_id", "cell", "n")


def item_activity_or_zero(area_keys: DataFrame, at_hour: DataFrame, divisor: float = DIVISOR) -> DataFrame:
    """(business_id, cell, n, penalty): every item, with 0 posts when its cell has none."""
    joined = area_keys.select("business_id", "cell").join(F.broadcast(at_hour), "cell", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select("business_id", "cell", n.alias("n"),
                         (n / F.lit(float(divisor))).alias("penalty"))


def hourly_count_arrays(counts: DataFrame) -> DataFrame:
    """(cell, counts array<bigint>[24]) with zeros for hours without posts."""
    per_cell = counts.groupBy("cell").agg(
        *[F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(F.lit(0))).cast("long").alias(f"h{h}")
          for h in range(24)])
    return per_cell.select("cell", F.array(*[F.col(f"h{h}") for h in range(24)]).alias("counts"))


def cell_daily_profile(counts: DataFrame) -> DataFrame:
    """(cell, counts[24], total, peak_hour) for every cell with posts."""
    arrays = hourly_count_arrays(counts)
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda acc, x: acc + x)
    peak = F.array_position("counts", F.array_max("counts")) - 1
    return arrays.select("cell", "counts", total.alias("total"), peak.cast("int").alias("peak_hour"))


def busiest_cells_by_hour(counts: DataFrame, top: int = 3) -> DataFrame:
    """(hour, rank, cell, n): per hour, the ``top`` cells with most posts, ties by cell."""
    w = Window.partitionBy("hour").orderBy(F.col("n").desc(), F.col("cell").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("hour", F.col("rank").cast("int"), "cell", "n")


def cell_restaurant_density(area_keys: DataFrame, counts: DataFrame, hour: int = HOUR,
                            grid: Grid = CITY_GRID) -> DataFrame:
    """(cell, restaurants, posts, all_day_posts) for every grid cell, empty ones included."""
    spark = area_keys.sparkSession
    cells = spark.range(grid.n_cells).select(F.col("id").cast("int").alias("cell"))
    rest = area_keys.groupBy("cell").agg(F.count(F.lit(1)).alias("restaurants"))
    per_cell = counts.groupBy("cell").agg(
        F.sum(F.when(F.col("hour") == hour, F.col("n")).otherwise(F.lit(0))).alias("posts"),
        F.sum("n").alias("all_day_posts"))
    out = cells.join(F.broadcast(rest), "cell", "left").join(F.broadcast(per_cell), "cell", "left")
    return out.select("cell",
                      F.coalesce("restaurants", F.lit(0)).cast("long").alias("restaurants"),
                      F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
                      F.coalesce("all_day_posts", F.lit(0)).cast("long").alias("all_day_posts"))


def crowding_near(items: DataFrame, clean: DataFrame, radius: float = 500.0, divisor: float = DIVISOR,
                  max_broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """(business_id, hour, n, penalty): posts within ``radius`` metres of each item, for all 24 hours of day.

    ``items`` is (business_id, latitude, longitude).  Posts from one point at one hour are
    counted before the join, so a landmark's posts meet the restaurants around it as a few rows.
    """
    points = clean.groupBy("latitude", "longitude", utc_hour("ts").alias("hour")).agg(F.count("*").alias("posts"))
    places = items.select("business_id", "latitude", "longitude")
    near_bins = with_near_bins(places, radius).select(
        "business_id", F.col("latitude").alias("item_lat"), F.col("longitude").alias("item_lon"), "bin")
    near = (with_bin(points, radius).join(small_side(near_bins, max_broadcast_rows), "bin")
            .where(great_circle("latitude", "longitude", "item_lat", "item_lon") <= radius))
    hourly = near.groupBy("business_id").agg(
        *[F.sum(F.when(F.col("hour") == h, F.col("posts"))).alias(f"h{h}") for h in range(24)])
    counts = F.array(*[F.coalesce(f"h{h}", F.lit(0)) for h in range(24)])
    every = places.select("business_id").join(hourly, "business_id", "left").select("business_id", F.posexplode(counts).alias("hour", "n"))
    return every.select("business_id", "hour", F.col("n").cast("long").alias("n"), (F.col("n") / F.lit(float(divisor))).alias("penalty"))


def unusual_crowds(clean: DataFrame, grid: Grid = CITY_GRID, days: int = 7) -> DataFrame:
    """(window_start, cell, n, expected, unusual) of every hour and cell with posts, after the first ``days`` days.

    ``expected`` is the mean count of the same cell and hour of day over the ``days`` days before; a
    day without posts counts 0.  An hour is unusual when it exceeds that by more than three
    standard deviations of a Poisson count, with one post added for quiet cells.
    """
    located = clean.select(utc_hour_start("ts").alias("window_start"), grid_cell("latitude", "longitude", grid).alias("cell"))
    counts = located.where("cell >= 0").groupBy("window_start", "cell").agg(F.count("*").alias("n"))
    counts = counts.withColumn("day", utc_day_number("window_start"))
    before = Window.partitionBy("cell", utc_hour("window_start")).orderBy("day").rangeBetween(-days, -1)
    compared = counts.withColumn("expected", F.coalesce(F.sum("n").over(before), F.lit(0)) / F.lit(float(days)))
    first = counts.agg(F.min("day").alias("first"))  # a single row
    late = compared.join(F.broadcast(first), F.col("day") >= F.col("first") + days)
    unusual = F.col("n") - F.col("expected") > 3 * F.sqrt(F.col("expected") + 1)
    return late.select("window_start", "cell", "n", "expected", unusual.alias("unusual"))
