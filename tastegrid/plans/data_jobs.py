"""Jobs that load, profile and export the raw tables.

Each function takes a session and the folder of raw tables and returns a
DataFrame; exports are written under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.flags import RECOMMEND_LABEL, true_flags
from tastegrid.functions.geo import grid_cell
from tastegrid.functions.posts import parse_created_at, point_valid, latitude, longitude, utc_date
from tastegrid.config import BROADCAST_KEY_ROWS
from tastegrid.operators import likes, users
from tastegrid.operators.joins import small_side
from tastegrid.plans import refresh as refresh_plan
from tastegrid.plans.context import RecommenderData
from tastegrid.plans.jobs import adjusted_lists
from tastegrid.sources import text
from tastegrid.sources.store import new_run_id


def _ctx(spark: SparkSession, data_dir: str) -> RecommenderData:
    return RecommenderData(spark, data_dir)


def _export_dir(ctx: RecommenderData, name: str) -> str:
    return f"{ctx.work_dir}/exports/{name}/{new_run_id()}"


# ---------------------------------------------------------------- user lines
def user_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """User id, name and average rating of every raw user line, typed or null."""
    return users.user_line_fields(_ctx(spark, data_dir).user_lines)


def invalid_user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw user lines that cannot become user records, with the reason."""
    return users.invalid_user_lines(_ctx(spark, data_dir).user_lines)


def load_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the quarantine of invalid lines and the user table; return the users."""
    ctx = _ctx(spark, data_dir)
    run = new_run_id()
    ctx.store.save("rejected_user_lines", users.invalid_user_lines(ctx.user_lines), run)
    return ctx.store.save("users", users.load_user_records(ctx.user_lines), run)


def user_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per whole-star bucket; also written as key-sorted bucket<TAB>n lines."""
    ctx = _ctx(spark, data_dir)
    hist = ctx.cut(users.rating_histogram(users.load_user_records(ctx.user_lines)))
    text.write_key_value(hist, "bucket", "n", _export_dir(ctx, "user_rating_histogram"))
    return hist


# ------------------------------------------------------------------- reviews
def reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per business over all reviews; also written as business_id<TAB>n."""
    ctx = _ctx(spark, data_dir)
    counts = ctx.cut(likes.distinct_reviews(ctx.reviews, ("review_id", "business_id"))
                     .groupBy("business_id").agg(F.count(F.lit(1)).alias("n")))
    text.write_key_value(counts, "business_id", "n", _export_dir(ctx, "reviews_per_business"))
    return counts


def review_count_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write business_id<TAB>n sorted by key and read the lines back, numbered."""
    ctx = _ctx(spark, data_dir)
    counts = likes.distinct_reviews(ctx.reviews, ("review_id", "business_id")) \
        .groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    path = _export_dir(ctx, "review_count_tsv")
    text.write_key_value(counts, "business_id", "n", path)
    return text.read_numbered_lines(spark, path, ctx.cut)


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean, deduplicated review table and a quarantine of unusable rows."""
    ctx = _ctx(spark, data_dir)
    run = new_run_id()
    distinct = likes.distinct_reviews(ctx.reviews, ("review_id", "user_id", "business_id", "stars", "date"))
    known = ctx.businesses.select("business_id", F.lit(True).alias("known"))
    tagged = distinct.join(small_side(known, BROADCAST_KEY_ROWS), "business_id", "left")
    reason = (F.when(F.col("stars").isNull(), F.lit("null_stars"))
              .when(~F.col("stars").between(1, 5), F.lit("stars_out_of_range"))
              .when(F.col("known").isNull(), F.lit("unknown_business")))
    tagged = ctx.cut(tagged.withColumn("reason", reason))
    ctx.store.save("rejected_reviews", tagged.where(F.col("reason").isNotNull())
                   .select("review_id", "user_id", "business_id", "stars", "date", "reason"), run)
    clean = tagged.where(F.col("reason").isNull()).select(
        "review_id", "user_id", "business_id", F.col("stars").cast("int").alias("stars"),
        F.try_to_date("date", "yyyy-MM-dd").alias("date"))
    return ctx.store.save("clean_reviews", clean, run)


def user_business_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's sorted distinct business ids; also written as user_id<TAB>ids."""
    ctx = _ctx(spark, data_dir)
    pairs = ctx.reviews.select("user_id", "business_id").distinct()
    lists = ctx.cut(pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("business_id")).alias("business_ids"))
                    .withColumn("n_businesses", F.size("business_ids").cast("int")))
    text.write_key_value(lists, "user_id", F.array_join("business_ids", ","),
                         _export_dir(ctx, "user_business_lists"))
    return lists


def review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeated rows, bad ratings, unknown businesses and users, missing dates."""
    ctx = _ctx(spark, data_dir)
    # Deduplicate and count copies in the same aggregation.
    distinct = ctx.reviews.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("user_id").alias("user_id"),
        F.first("business_id").alias("business_id"), F.first("stars").alias("stars"),
        F.first("date").alias("date"))
    known_b = ctx.businesses.select("business_id", F.lit(True).alias("kb"))
    known_u = users.load_user_records(ctx.user_lines).select("user_id", F.lit(True).alias("ku"))
    tagged = (distinct.join(small_side(known_b, BROADCAST_KEY_ROWS), "business_id", "left")
              .join(small_side(known_u, BROADCAST_KEY_ROWS), "user_id", "left"))
    row = tagged.agg(
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count(F.when(F.col("stars").isNull(), 1)).alias("null_stars"),
        F.count(F.when(F.col("stars").isNotNull() & ~F.col("stars").between(1, 5), 1)).alias("stars_out_of_range"),
        F.count(F.when(F.col("kb").isNull(), 1)).alias("unknown_business"),
        F.count(F.when(F.col("ku").isNull(), 1)).alias("unknown_user"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("null_date"))
    issues = ["repeated_rows", "null_stars", "stars_out_of_range", "unknown_business", "unknown_user", "null_date"]
    structs = [F.struct(F.lit(i).alias("issue"), F.coalesce(F.col(i), F.lit(0)).alias("n")) for i in issues]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.issue", F.col("s.n").cast("long").alias("n"))


# ---------------------------------------------------------------- businesses
def business_flag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business, which of the eight amenity flags are true, in keyword order."""
    b = _ctx(spark, data_dir).businesses
    return b.select("business_id", "name", true_flags().alias("flags")) \
        .withColumn("n_flags", F.size("flags").cast("int"))


def recommend_flag_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses with at least two amenity flags, labelled; also written as name<TAB>label."""
    ctx = _ctx(spark, data_dir)
    labelled = ctx.cut(ctx.businesses.where(F.size(true_flags()) >= 2)
                       .select("business_id", "name", F.lit(RECOMMEND_LABEL).alias("label")))
    path = _export_dir(ctx, "recommend_flag_labels")
    labelled.select(F.concat_ws("\t", "name", "label").alias("value")).write.mode("errorifexists").text(path)
    return labelled


# ------------------------------------------------------------------- reports
def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each stage of the recommendation flow."""
    ctx = _ctx(spark, data_dir)
    stages = refresh_plan.stage_counts(ctx)
    keys = ctx.cut(ctx.area_keys)
    area_reviews = ctx.cut(likes.in_area_reviews(ctx.reviews, keys))
    lk = area_reviews.where(F.col("stars") > ctx.like_above)
    per_user = lk.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    user_row = per_user.agg(
        F.count(F.lit(1)).alias("users_with_like"),
        F.count(F.when(F.col("n") > ctx.more_than, 1)).alias("active_users"),
        F.coalesce(F.sum(F.when(F.col("n") > ctx.more_than, F.col("n"))), F.lit(0)).alias("active_likes"))
    review_row = area_reviews.agg(F.count(F.lit(1)).alias("area_reviews"),
                                  F.count(F.when(F.col("stars") > ctx.like_above, 1)).alias("likes"))
    recs, _ = adjusted_lists(ctx)
    clean = ctx.clean_posts
    counts = ctx.hour_counts

    def long(row: DataFrame, names: list[str]) -> DataFrame:
        return row.select(F.explode(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).cast("long").alias("n"))
                                             for n in names])).alias("s")).select("s.*")

    parts = [
        long(review_row, ["area_reviews", "likes"]),
        long(user_row, ["users_with_like", "active_users", "active_likes"]),
        long(clean.agg(F.count(F.lit(1)).alias("clean_posts")), ["clean_posts"]),
        long(counts.where(F.col("hour") == ctx.hour).agg(F.count(F.lit(1)).alias("cells_at_hour")), ["cells_at_hour"]),
        long(recs.agg(F.count(F.lit(1)).alias("recommendations")), ["recommendations"]),
    ]
    out = stages
    for part in parts:
        out = out.unionByName(part)
    return out


def post_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: rows, re-deliveries, bad times, missing points, off-grid and late posts."""
    g = _ctx(spark, data_dir).geo_posts
    firsts = g.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("ingested_at").alias("ingested_at"),
        F.first("created_at").alias("created_at"), F.first("coordinates").alias("coordinates"))
    ts = parse_created_at("created_at")
    has_point = point_valid("coordinates")
    valid = ts.isNotNull() & has_point
    cell = grid_cell(latitude("coordinates"), longitude("coordinates"))
    late = F.unix_micros("ingested_at") - F.unix_micros(ts) > F.lit(2 * 3_600_000_000)
    per = firsts.select(utc_date("ingested_at").alias("day"), "copies",
                        ts.isNull().alias("bad_time"), (~has_point).alias("no_point"),
                        (valid & (cell < 0)).alias("off_grid"), F.coalesce(late, F.lit(False)).alias("late"))
    return per.groupBy("day").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("redelivered"),
        F.sum(F.col("bad_time").cast("long")).alias("bad_time"),
        F.sum(F.col("no_point").cast("long")).alias("no_point"),
        F.sum(F.col("off_grid").cast("long")).alias("off_grid"),
        F.sum(F.col("late").cast("long")).alias("late"))


# -------------------------------------------------------------- round trips
def key_list_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study-area keys one per line and read them back."""
    ctx = _ctx(spark, data_dir)
    path = _export_dir(ctx, "area_key_list")
    text.write_lines(ctx.area_keys.select("business_id"), path, "business_id")
    return text.read_lines(spark, path, "business_id")


def tuple_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cells, vectors and hour counts as tuple text, parse them back and join."""
    ctx = _ctx(spark, data_dir)
    base = _export_dir(ctx, "tuple_text")
    keys, vectors, counts = ctx.cut(ctx.area_keys), ctx.cut(ctx.vectors), ctx.cut(ctx.hour_counts)
    text.write_lines(text.format_id_cell(keys), f"{base}/cells")
    text.write_lines(text.format_id_vector(vectors), f"{base}/vectors")
    text.write_lines(text.format_hour_cell_count(counts), f"{base}/hour_counts")
    cells, bad_cells = text.parse_id_cell(text.read_lines(spark, f"{base}/cells"))
    vecs, bad_vecs = text.parse_id_vector(text.read_lines(spark, f"{base}/vectors"))
    hc, bad_hc = text.parse_hour_cell_count(text.read_lines(spark, f"{base}/hour_counts"))
    rejected = bad_cells.count() + bad_vecs.count() + bad_hc.count()
    mismatched = hc.exceptAll(counts).count() + counts.exceptAll(hc).count()
    if rejected or mismatched:
        raise ValueError(f"tuple text round trip lost data: {rejected} rejected lines, "
                         f"{mismatched} hour-count rows differ")
    return vecs.join(cells, "business_id", "inner").select("business_id", "cell", "vector")


def save_and_reload_likes(spark: SparkSession, data_dir: str, table: str = "in_area_likes",
                          replace: bool = True) -> DataFrame:
    """Save in-area likes as a named Parquet table and reload it by SQL.

    The name stays the same from run to run, so other scripts find the table.
    With ``replace`` false an existing table is an error.
    """
    from tastegrid.sources.catalog import reload_by_sql, save_table
    ctx = _ctx(spark, data_dir)
    save_table(ctx.likes, table, f"{ctx.work_dir}/catalog/{table}/{new_run_id()}", replace)
    return reload_by_sql(spark, table)
