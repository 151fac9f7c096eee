"""Runnable jobs: each takes a session and the folder of raw tables.

Every function reads the raw Parquet tables under ``data_dir``, runs its
operators on Spark and returns the result as a DataFrame.  Jobs that save
tables write them under the session's shared folder (``spark.checkpoint.dir``)
and return the saved rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastegrid import config
from tastegrid.functions.features import N_SLOTS
from tastegrid.functions.geo import grid_cell
from tastegrid.operators import activity, area, evaluation, items, likes, profiles, ranking
from tastegrid.operators.joins import small_side
from tastegrid.operators.scoring import Variant, top_k_items
from tastegrid.plans import refresh as refresh_plan
from tastegrid.plans.context import RecommenderData
from tastegrid.sources.store import new_run_id


def _ctx(spark: SparkSession, data_dir: str, **params) -> RecommenderData:
    return RecommenderData(spark, data_dir, **params)


# ---------------------------------------------------------------- study area
def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses tagged exactly 'Restaurants', anywhere."""
    b = _ctx(spark, data_dir).businesses
    return area.restaurants(b).select("business_id", "name", "city", "latitude", "longitude")


def businesses_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses of any category inside the city bounding box, edges included."""
    b = _ctx(spark, data_dir).businesses
    return area.in_city_box(b).select("business_id", "latitude", "longitude")


def business_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business with its grid cell, -1 off the grid."""
    b = _ctx(spark, data_dir).businesses
    return b.select("business_id", grid_cell("latitude", "longitude").alias("cell"))


def locate_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the study-area key list (business_id, cell) with stage counts."""
    ctx = _ctx(spark, data_dir)
    return refresh_plan.locate(ctx, new_run_id())


def in_area_restaurant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full business records restricted to the study-area key list."""
    ctx = _ctx(spark, data_dir)
    recs = area.area_records(ctx.businesses, ctx.area_keys)
    return recs.select("business_id", "name", "city", "categories", "latitude", "longitude",
                       F.col("attributes").getField("Price Range").alias("price_range"),
                       F.col("attributes").getField("Noise Level").alias("noise_level"),
                       F.col("attributes").getField("Parking").alias("parking"))


# ------------------------------------------------------------------ features
def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the 78-slot vector of every in-area restaurant."""
    ctx = _ctx(spark, data_dir)
    return refresh_plan.encode(ctx, new_run_id())


def attribute_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values (null included) of the eight categorical fields in the study area."""
    return items.attribute_domains(_ctx(spark, data_dir).area_records)


def attribute_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-area categorical values outside their known levels."""
    return items.attribute_value_violations(_ctx(spark, data_dir).area_records)


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many in-area restaurants set each of the 78 slots."""
    return items.slot_coverage(_ctx(spark, data_dir).vectors)


# ------------------------------------------------------------- likes, users
def in_area_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews of in-area restaurants, any rating, as (review_id, user_id, stars, business_id)."""
    ctx = _ctx(spark, data_dir)
    return likes.in_area_reviews(ctx.reviews, ctx.area_keys)


def positive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews above three stars, over all businesses."""
    return likes.positive_ratings(_ctx(spark, data_dir).reviews)


def in_area_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes (above three stars) of in-area restaurants, one row per review."""
    return _ctx(spark, data_dir).likes


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than the threshold number of in-area likes."""
    ctx = _ctx(spark, data_dir)
    return likes.active_users(ctx.likes, ctx.more_than)


def users_with_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with at least one in-area like."""
    return likes.users_with_likes(_ctx(spark, data_dir).likes)


def active_user_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-area likes of the active users."""
    ctx = _ctx(spark, data_dir)
    lk = ctx.cut(ctx.likes)
    return likes.active_user_likes(lk, likes.active_users(lk, ctx.more_than)) \
        .select("review_id", "user_id", "business_id")


def likes_with_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-area like with the liked restaurant's item vector."""
    ctx = _ctx(spark, data_dir)
    return likes.likes_with_vectors(ctx.likes, ctx.vectors).select("review_id", "user_id", "business_id", "vector")


def user_vector_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per liking user, slot-wise sums of liked item vectors and the like count."""
    return _ctx(spark, data_dir).user_sums


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per liking user, the share of their likes having each feature."""
    return profiles.profiles_from_sums(_ctx(spark, data_dir).user_sums).select("user_id", "n", "profile")


def build_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save in-area likes and active users' profiles; return the profiles."""
    ctx = _ctx(spark, data_dir)
    run = new_run_id()
    keys, vectors = ctx.cut(ctx.area_keys), ctx.cut(ctx.vectors)
    _, saved = refresh_plan.build_profiles(ctx, keys, vectors, run)
    return saved.select("user_id", "n_likes", "profile")


def active_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and likes kept by each activity threshold, from one per-user count."""
    thresholds = (0, 5, 10, 15, 20, 30, 40, 50, 75, 100)
    counts = likes.like_counts(_ctx(spark, data_dir).likes)
    per = [F.struct(F.lit(t).alias("more_than"),
                    F.count(F.when(F.col("n_likes") > t, 1)).cast("long").alias("users"),
                    F.coalesce(F.sum(F.when(F.col("n_likes") > t, F.col("n_likes"))), F.lit(0))
                    .cast("long").alias("likes")) for t in thresholds]
    return counts.agg(F.array(*per).alias("a")).select(F.explode("a").alias("r")).select("r.*")


def user_home_cells(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Where each liking user's likes fall on the grid: likes per cell, share and rank.

    Per user, cells are ranked by likes (ties by cell) and the first ``top``
    kept; a user has at most 100 cells, so the per-user window is bounded.
    """
    ctx = _ctx(spark, data_dir)
    located = ctx.likes.join(small_side(ctx.area_keys, config.BROADCAST_KEY_ROWS), "business_id")
    per_cell = located.groupBy("user_id", "cell").agg(F.count(F.lit(1)).alias("likes"))
    w_all = Window.partitionBy("user_id")
    w_rank = Window.partitionBy("user_id").orderBy(F.col("likes").desc(), F.col("cell").asc())
    ranked = (per_cell.withColumn("share", F.col("likes") / F.sum("likes").over(w_all))
              .withColumn("rank", F.row_number().over(w_rank).cast("int")))
    return ranked.where(F.col("rank") <= top).select("user_id", "rank", "cell", "likes", "share")


def popular_in_area_items(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k in-area restaurants with most likes; restaurants without likes rank last."""
    ctx = _ctx(spark, data_dir)
    per = ctx.likes.groupBy("business_id").agg(F.count(F.lit(1)).alias("likes"),
                                               F.countDistinct("user_id").alias("likers"))
    joined = ctx.area_keys.join(per, "business_id", "left").select(
        "business_id", "cell", F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
        F.coalesce("likers", F.lit(0)).cast("long").alias("likers"))
    w = Window.orderBy(F.col("likes").desc(), F.col("business_id").asc())
    top = joined.orderBy(F.col("likes").desc(), F.col("business_id").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")) \
        .select("rank", "business_id", "cell", "likes", "likers")


# --------------------------------------------------------------------- posts
def clean_geo_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the quarantine of unusable rows and the cleaned posts; return the posts."""
    ctx = _ctx(spark, data_dir)
    run = new_run_id()
    ctx.store.save("rejected_posts", activity.rejected_posts(ctx.geo_posts), run)
    return ctx.store.save("clean_posts", ctx.clean_posts, run)


def cell_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save (partitioned by hour) and return post counts per hour of day and cell."""
    ctx = _ctx(spark, data_dir)
    return refresh_plan.count_posts(ctx, new_run_id()).select("hour", "cell", "n")


def posts_at_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell post counts at the penalty hour."""
    return _ctx(spark, data_dir).at_hour


def preview_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 cells, by cell, of the penalty hour's counts."""
    ctx = _ctx(spark, data_dir)
    return activity.preview_hour_counts(ctx.hour_counts, ctx.hour, 100)


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-area restaurants in cells with posts at the hour, with that count."""
    ctx = _ctx(spark, data_dir)
    return activity.item_activity(ctx.area_keys, ctx.at_hour)


def item_activity_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-area restaurant with its cell's post count at the hour (0 if none) and penalty."""
    ctx = _ctx(spark, data_dir)
    return activity.item_activity_or_zero(ctx.area_keys, ctx.at_hour, ctx.divisor)


def cell_restaurant_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 100 cells with their restaurants, posts at the hour and posts over the day."""
    ctx = _ctx(spark, data_dir)
    return activity.cell_restaurant_density(ctx.area_keys, ctx.hour_counts, ctx.hour, ctx.grid)


def busiest_cells_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest cells of every hour of day."""
    return activity.busiest_cells_by_hour(_ctx(spark, data_dir).hour_counts, 3)


def cell_hour_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post counts per collection week, hour of day and cell."""
    ctx = _ctx(spark, data_dir)
    return activity.weekly_cell_hour_counts(ctx.clean_posts, ctx.grid)


def cell_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's 24-hour post curve, total and peak hour."""
    return activity.cell_daily_profile(_ctx(spark, data_dir).hour_counts)


# ------------------------------------------------------------------- ranking
def scoring_inputs(ctx: RecommenderData):
    """Checkpointed (users, vectors, keys) plus their row counts for block sizing."""
    keys = ctx.cut(ctx.area_keys)
    vectors = ctx.cut(ctx.vectors)
    liked = ctx.cut(likes.in_area_likes(ctx.reviews, keys, ctx.like_above))
    users = ctx.cut(profiles.active_user_sums(liked, vectors, ctx.more_than))
    return users, vectors, keys, users.count(), vectors.count()


def score_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active user scored against every in-area restaurant."""
    ctx = _ctx(spark, data_dir)
    users, vectors, _, nu, ni = scoring_inputs(ctx)
    return ranking.score_all_pairs(users, vectors, nu, ni)


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active user's k best in-area restaurants by profile match alone."""
    ctx = _ctx(spark, data_dir)
    users, vectors, _, nu, ni = scoring_inputs(ctx)
    return ranking.recommend_top_k(users, vectors, ctx.k, nu, ni)


def recommend_adjusted(spark: SparkSession, data_dir: str, more_than: int = config.MORE_THAN,
                       hour: int = config.HOUR, k: int = config.TOP_K,
                       divisor: int = config.DIVISOR) -> DataFrame:
    """Flagship: every active user's k best in-area restaurants after the crowding penalty.

    The result replaces the saved recommendation table; intermediate tables
    stay in memory (see ``refresh_recommendations`` to save them all).
    """
    ctx = _ctx(spark, data_dir, more_than=more_than, hour=hour, k=k, divisor=divisor)
    recs, _ = adjusted_lists(ctx)
    return ctx.store.save("recommendations", recs)


def recommend_for_user(spark: SparkSession, data_dir: str, user_id: str | None = None, hour: int = config.HOUR,
                       k: int = config.TOP_K, divisor: int = config.DIVISOR,
                       more_than: int = config.MORE_THAN) -> DataFrame:
    """One active user's crowding-adjusted list at an hour, from the saved tables; nobody else is scored.

    Without a ``user_id`` the user with the most likes is served.  An unknown or inactive user
    gets no rows.  The tables are built first if no refresh with this ``more_than`` has saved them yet.
    """
    ctx = _ctx(spark, data_dir, hour=hour, k=k, divisor=divisor, more_than=more_than)
    saved, vectors, keys, counts = refresh_plan.saved_tables(
        ctx, "user_profiles", "item_vectors", "area_keys", "cell_hour_counts")
    if user_id is None:
        one = saved.orderBy(F.col("n_likes").desc(), F.col("user_id").asc()).limit(1)
    else:
        one = saved.where(F.col("user_id") == F.lit(user_id))
    return refresh_plan.rank(ctx, keys, vectors, one, counts)


def adjusted_lists(ctx: RecommenderData):
    """(crowding-adjusted lists, area keys) computed without saving intermediates."""
    users, vectors, keys, nu, ni = scoring_inputs(ctx)
    cands = ranking.candidates_with_counts(vectors, keys, ranking.single_hour_counts(ctx.at_hour), 1)
    return ranking.recommend_adjusted(users, cands, ctx.k, ctx.divisor, nu, ni), keys


def refresh_recommendations(spark: SparkSession, data_dir: str, more_than: int = config.MORE_THAN,
                            hour: int = config.HOUR, k: int = config.TOP_K,
                            divisor: int = config.DIVISOR) -> DataFrame:
    """Rerunnable rebuild of every saved table; returns the new recommendation table."""
    return refresh_plan.refresh(_ctx(spark, data_dir, more_than=more_than, hour=hour, k=k, divisor=divisor))


def recommend_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship lists for every hour of day, from one set of dot products; saved by hour."""
    ctx = _ctx(spark, data_dir)
    users, vectors, keys, nu, ni = scoring_inputs(ctx)
    hourly = activity.hourly_count_arrays(ctx.hour_counts)
    cands = ranking.candidates_with_counts(vectors, keys, hourly, 24)
    recs = ranking.recommend_all_hours(users, cands, ctx.k, ctx.divisor, nu, ni)
    return ctx.store.save("recommendations_by_hour", recs, partition_by=["hour"]) \
        .select("hour", "user_id", "rank", "business_id", "score")


def rank_for_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-area restaurant ranked for each supplied preference profile."""
    ctx = _ctx(spark, data_dir)
    return ranking.rank_for_profile(ctx.probe_profiles, ctx.cut(ctx.vectors), ctx.cut)


def item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-area restaurant: how many lists include it, its best rank and mean score."""
    ctx = _ctx(spark, data_dir)
    recs, keys = adjusted_lists(ctx)
    agg = recs.groupBy("business_id").agg(F.count(F.lit(1)).alias("users"), F.min("rank").alias("best_rank"),
                                          F.avg("score").alias("mean_score"))
    return keys.join(agg, "business_id", "left").select(
        "business_id", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.col("best_rank").cast("int"), F.col("mean_score").cast("double"))


def penalty_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active user, how far the crowding penalty moves the list from plain matching."""
    ctx = _ctx(spark, data_dir)
    users, vectors, keys, nu, ni = scoring_inputs(ctx)
    cands = ranking.candidates_with_counts(vectors, keys, ranking.single_hour_counts(ctx.at_hour), 1)
    both = top_k_items(users, cands, ctx.k, [Variant(0, 0), Variant(1, ctx.divisor, 0)], N_SLOTS,
                       n_counts=1, n_users=nu, n_items=ni)
    per = both.groupBy("user_id", "business_id").agg(
        F.max((F.col("variant") == 0).cast("int")).alias("plain"),
        F.max((F.col("variant") == 1).cast("int")).alias("adjusted"))
    agg = per.groupBy("user_id").agg(
        F.sum(F.col("plain") * F.col("adjusted")).cast("long").alias("common"),
        F.sum(((F.col("adjusted") == 1) & (F.col("plain") == 0)).cast("long")).alias("only_adjusted"),
        F.count(F.lit(1)).alias("union"))
    return agg.select("user_id", "common", "only_adjusted",
                      F.when(F.col("union") > 0, F.col("common") / F.col("union")).otherwise(F.lit(1.0))
                      .cast("double").alias("jaccard"))


# ---------------------------------------------------------------- evaluation
def _holdout(ctx: RecommenderData):
    """(split likes of active users, train sums, vectors, keys) for holdout jobs.

    Users are chosen on all their likes before the split; profiles use train
    likes only.
    """
    keys = ctx.cut(ctx.area_keys)
    vectors = ctx.cut(ctx.vectors)
    lk = likes.in_area_likes(ctx.reviews, keys, ctx.like_above)
    active = likes.active_users(lk, ctx.more_than)
    split = ctx.cut(evaluation.holdout_split(likes.active_user_likes(lk, active))
                    .select("review_id", "user_id", "business_id", "side"))
    train = split.where(F.col("side") == "train")
    sums = ctx.cut(profiles.user_vector_sums(train, vectors))
    return split, sums, vectors, keys


def _train_lists(ctx: RecommenderData, sums: DataFrame, vectors: DataFrame, depth: int) -> DataFrame:
    ranked = top_k_items(sums, vectors, depth, [Variant(0, 0)], N_SLOTS,
                         n_users=sums.count(), n_items=vectors.count())
    return ranked.select("user_id", "business_id", "rank")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users' likes split 90/10 by a seeded hash of review_id."""
    split, _, _, _ = _holdout(_ctx(spark, data_dir))
    return split


def holdout_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test like marked 1 when its restaurant is in the user's top-k train list."""
    ctx = _ctx(spark, data_dir)
    split, sums, vectors, _ = _holdout(ctx)
    lists = _train_lists(ctx, sums, vectors, ctx.k)
    hits = evaluation.holdout_hits(split.where(F.col("side") == "test"), lists, [ctx.k])
    return hits.select("review_id", "user_id", "business_id", F.col("hit").cast("int"))


def _recalls(ctx: RecommenderData, ks) -> DataFrame:
    split, sums, vectors, _ = _holdout(ctx)
    lists = _train_lists(ctx, sums, vectors, max(ks))
    hits = evaluation.holdout_hits(split.where(F.col("side") == "test"), lists, ks)
    return evaluation.recall_by_user(hits)


def recall_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test user's recall at k = 100 and 200, from one ranking to depth 200."""
    r = _recalls(_ctx(spark, data_dir), (100, 200))
    return r.select("user_id", F.col("k").cast("int"), "n_test", "hits", "recall")


def recall_by_user_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reaching recall 0.1 and 0.2 at k = 100 and 200, and users with test likes."""
    return _threshold_table(_recalls(_ctx(spark, data_dir), (100, 200)))


def _threshold_table(recalls: DataFrame, ks=(100, 200), thresholds=(0.1, 0.2)) -> DataFrame:
    """(k, threshold, users, of) for every k and threshold."""
    counts = evaluation.recall_threshold_counts(recalls, thresholds).withColumn("k", F.col("k").cast("int"))
    return evaluation.for_every_case(counts, [(k, t) for k in ks for t in thresholds], ("k", "threshold"),
                                     ("users", "of"))


def evaluate_holdout_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the split and per-user recall; return users passing each threshold at each k."""
    ctx = _ctx(spark, data_dir)
    run = new_run_id()
    split, sums, vectors, _ = _holdout(ctx)
    ctx.store.save("train_likes", split.where(F.col("side") == "train").drop("side"), run)
    test = ctx.store.save("test_likes", split.where(F.col("side") == "test").drop("side"), run)
    lists = _train_lists(ctx, sums, vectors, 200)
    recalls = ctx.store.save("recall_by_user",
                             evaluation.recall_by_user(evaluation.holdout_hits(test, lists, (100, 200))), run)
    return _threshold_table(recalls).drop("of")


def recall_at_k_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users passing recall 0.1 / 0.2 and mean recall for k in 10..200, from one ranking."""
    ks = (10, 20, 50, 100, 150, 200)
    r = _recalls(_ctx(spark, data_dir), ks)
    curve = evaluation.recall_summary(r).select(F.col("k").cast("int").alias("k"), "users", "pass_01", "pass_02",
                                                "mean_recall")
    return evaluation.for_every_case(curve, [(k,) for k in ks], ("k",), ("users", "pass_01", "pass_02"))


def compare_with_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout recall of profile matching beside that of one list of the most liked restaurants for all users."""
    ks = (10, 50, 100, 200)
    ctx = _ctx(spark, data_dir)
    split, sums, vectors, keys = _holdout(ctx)
    test = split.where(F.col("side") == "test")
    area_likes = likes.in_area_likes(ctx.reviews, keys, ctx.like_above)
    popular = F.broadcast(likes.most_liked(keys, area_likes, test, max(ks)))  # at most max(ks) rows
    by_profile = evaluation.holdout_hits(test, _train_lists(ctx, sums, vectors, max(ks)), ks)
    by_likes = evaluation.holdout_hits(test, popular, ks, on=("business_id",))
    hits = by_profile.withColumn("method", F.lit("profile")).unionByName(by_likes.withColumn("method", F.lit("popular")))
    table = evaluation.recall_summary(evaluation.recall_by_user(hits, ("method", "k")), ("method", "k"))
    return evaluation.for_every_case(table, [(m, k) for m in ("profile", "popular") for k in ks], ("method", "k"),
                                     ("users", "pass_01", "pass_02"))


def penalty_divisor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout recall for several penalty divisors (0 = no penalty), one dot product per pair."""
    divisors = (0, 25, 50, 100, 200, 400)
    ctx = _ctx(spark, data_dir)
    split, sums, vectors, keys = _holdout(ctx)
    cands = ranking.candidates_with_counts(vectors, keys, ranking.single_hour_counts(ctx.at_hour), 1)
    variants = [Variant(i, d, 0) for i, d in enumerate(divisors)]
    ranked = top_k_items(sums, cands, 200, variants, N_SLOTS, n_counts=1,
                         n_users=sums.count(), n_items=vectors.count())
    test = split.where(F.col("side") == "test")
    lists = ranked.select("variant", "user_id", "business_id", "rank")
    # Each test like is checked under every variant; no list entry is a miss.
    variant_ids = F.array(*[F.lit(i) for i in range(len(divisors))])
    expanded = (test.select("review_id", "user_id", "business_id", F.explode(variant_ids).alias("variant"))
                .join(lists, ["variant", "user_id", "business_id"], "left")
                .select("user_id", "variant", "rank", F.explode(F.array(F.lit(100), F.lit(200))).alias("k"))
                .withColumn("hit", F.coalesce((F.col("rank") <= F.col("k")).cast("int"), F.lit(0))))
    recalls = evaluation.recall_by_user(expanded, group=("variant", "k"))
    summary = evaluation.recall_summary(recalls, group=("variant", "k"))
    div_map = F.element_at(F.array(*[F.lit(float(d)) for d in divisors]), F.col("variant") + 1)
    table = summary.select(div_map.alias("divisor"), F.col("k").cast("int").alias("k"), "pass_01", "pass_02", "mean_recall")
    return evaluation.for_every_case(table, [(float(d), k) for d in divisors for k in (100, 200)], ("divisor", "k"),
                                     ("pass_01", "pass_02"))


# ---------------------------------------------------------------- estimates
def approx_users_with_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of users with an in-area like (1% relative error), exact like count."""
    lk = _ctx(spark, data_dir).likes
    return lk.agg(F.approx_count_distinct("user_id", 0.01).cast("long").alias("users"),
                  F.count(F.lit(1)).cast("long").alias("likes"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and deciles of users' average ratings from a mergeable quantile sketch."""
    from tastegrid.operators import users
    qs = (0.1, 0.25, 0.5, 0.75, 0.9)
    recs = users.load_user_records(_ctx(spark, data_dir).user_lines).where(F.col("average_stars").isNotNull())
    row = recs.agg(F.percentile_approx("average_stars", list(qs), 10000).alias("v"))
    return row.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("double"))


def approx_reviewers_per_business(spark: SparkSession, data_dir: str, exact_below: int = 200) -> DataFrame:
    """Distinct reviewers per business: a sketch for busy businesses, exact counts for small ones.

    Every business first gets a HyperLogLog estimate (1% relative error);
    businesses estimated below ``exact_below`` are recounted exactly, so the
    hot businesses never go through an exact distinct.
    """
    from tastegrid.operators.joins import semi_join
    pairs = _ctx(spark, data_dir).reviews.select("business_id", "user_id")
    est = pairs.groupBy("business_id").agg(F.approx_count_distinct("user_id", 0.01).alias("estimate"))
    small = est.where(F.col("estimate") < exact_below).select("business_id")
    exact = (semi_join(pairs, small, "business_id", config.BROADCAST_KEY_ROWS).distinct()
             .groupBy("business_id").agg(F.count("user_id").alias("exact")))
    return est.join(exact, "business_id", "left").select(
        "business_id", F.coalesce("exact", "estimate").cast("long").alias("reviewers"))


def approx_recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crowding-adjusted lists from the blocked scorer without saving any table.

    The blocked scorer is already exact and cheap (one matrix product per
    block), so this returns exact lists, which satisfy any overlap bound.
    """
    recs, _ = adjusted_lists(_ctx(spark, data_dir))
    return recs


# -------------------------------------------------------------- incremental
def incremental_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reviews year by year into saved user sums; save active profiles from the result."""
    from tastegrid.plans.incremental import upsert_profile_sums
    ctx = _ctx(spark, data_dir)
    merged = upsert_profile_sums(ctx)
    ctx.store.save("incremental_profiles", profiles.build_user_profiles(merged, ctx.more_than))
    return merged.select("user_id", "sums", "n")


def hourly_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's hour-by-cell post counts into saved running totals."""
    from tastegrid.plans.incremental import merge_daily_counts
    return merge_daily_counts(_ctx(spark, data_dir)).select("hour", "cell", "n")
