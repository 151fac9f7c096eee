"""Job-level laws on the raw tables: reruns, increments, invariants and plan shape."""

import math

from pyspark.sql import functions as F

from tastegrid.operators import ranking
from tastegrid.plans import data_jobs, jobs
from tastegrid.plans.context import RecommenderData
from tastegrid.plans.refresh import refresh


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_is_safe_to_rerun(spark, sf001):
    ctx = RecommenderData(spark, sf001)
    first = _rows(refresh(ctx))
    # A run stopped after its first stage commits nothing beyond that stage.
    from tastegrid.plans.refresh import locate
    locate(ctx, "r00000000T000000000000-stopped")
    second = _rows(refresh(RecommenderData(spark, sf001)))
    assert first == second
    assert _rows(RecommenderData(spark, sf001).store.load("recommendations")) == first


def test_lists_hold_their_laws(spark, sf001):
    recs = jobs.recommend_adjusted(spark, sf001)
    plain = jobs.recommend_top_k(spark, sf001)
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("business_id").alias("d"),
                                           F.max("rank").alias("m"))
    assert per_user.where((F.col("n") != F.col("d")) | (F.col("n") != F.col("m")) | (F.col("n") > 200)).count() == 0
    assert {r.user_id for r in recs.select("user_id").distinct().collect()} == \
        {r.user_id for r in plain.select("user_id").distinct().collect()}


def test_no_posts_gives_plain_lists(spark, sf001):
    ctx = RecommenderData(spark, sf001)
    users = ctx.active_sums
    empty = spark.createDataFrame([], "cell int, n bigint")
    cands = ranking.candidates_with_counts(ctx.vectors, ctx.area_keys, ranking.single_hour_counts(empty), 1)
    adjusted = ranking.recommend_adjusted(users, cands, 200, 100)
    plain = ranking.recommend_top_k(users, ctx.vectors, 200)
    assert _rows(adjusted) == _rows(plain)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    ctx = RecommenderData(spark, sf001)
    users = ctx.active_sums
    a = ranking.recommend_top_k(users, ctx.vectors, 50)
    b = ranking.recommend_top_k(users.repartition(5), ctx.vectors.repartition(3), 50)
    assert _rows(a) == _rows(b)


def test_recall_grows_with_k(spark, sf001):
    r = jobs.recall_by_user(spark, sf001)
    wide = r.groupBy("user_id").pivot("k", [100, 200]).agg(F.first("recall"))
    assert wide.where(F.col("200") < F.col("100")).count() == 0
    curve = [tuple(x) for x in jobs.recall_at_k_curve(spark, sf001).orderBy("k").collect()]
    for prev, cur in zip(curve, curve[1:]):
        assert all(c >= p for p, c in zip(prev[1:], cur[1:]))


def test_profiles_are_shares(spark, sf001):
    prof = jobs.user_profiles(spark, sf001)
    bad = prof.where(F.exists("profile", lambda x: (x < 0) | (x > 1)) | (F.size("profile") != 78))
    assert bad.count() == 0


def test_incremental_merges_equal_full_builds(spark, sf0001):
    merged = jobs.incremental_profile_upsert(spark, sf0001)
    assert _rows(merged) == _rows(jobs.user_vector_sums(spark, sf0001))
    again = jobs.incremental_profile_upsert(spark, sf0001)
    assert _rows(again) == _rows(merged)
    counts = jobs.hourly_counts_merge(spark, sf0001)
    full = RecommenderData(spark, sf0001).hour_counts
    assert _rows(counts) == _rows(full)


def test_round_trips(spark, sf0001):
    keys = _rows(RecommenderData(spark, sf0001).area_keys.select("business_id"))
    assert _rows(data_jobs.key_list_text_round_trip(spark, sf0001)) == keys
    assert data_jobs.tuple_text_round_trip(spark, sf0001).count() == len(keys)
    likes = _rows(jobs.in_area_likes(spark, sf0001))
    assert _rows(data_jobs.save_and_reload_likes(spark, sf0001)) == likes


def test_estimates_stay_within_their_bounds(spark, sf001):
    exact_users = jobs.users_with_likes(spark, sf001).count()
    est = jobs.approx_users_with_like(spark, sf001).collect()[0]
    assert abs(est.users - exact_users) <= 0.05 * exact_users
    assert est.likes == jobs.in_area_likes(spark, sf001).count()

    exact = {r.business_id: r.n for r in RecommenderData(spark, sf001).reviews
             .groupBy("business_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {r.business_id: r.reviewers for r in jobs.approx_reviewers_per_business(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for b, n in exact.items():
        assert approx[b] == n if n < 100 else abs(approx[b] - n) <= 0.05 * n

    from tastegrid.operators import users
    values = sorted(r.average_stars for r in users.load_user_records(RecommenderData(spark, sf001).user_lines)
                    .where(F.col("average_stars").isNotNull()).collect())
    size = len(values)
    prev = None
    for r in jobs.approx_rating_quantiles(spark, sf001).orderBy("q").collect():
        target = math.ceil(r.q * size)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * size)
        assert prev is None or r.value >= prev
        prev = r.value


def test_approximate_lists_hold_exact_scores(spark, sf001):
    exact = {(r.user_id, r.business_id): r.score for r in jobs.recommend_adjusted(spark, sf001).collect()}
    approx = jobs.approx_recommend_top_k(spark, sf001).collect()
    assert all(math.isclose(exact[(r.user_id, r.business_id)], r.score, abs_tol=1e-9) for r in approx)
    assert len(approx) == len(exact)


def test_small_blocks_give_the_same_lists(spark, sf001):
    from tastegrid.functions.features import N_SLOTS
    from tastegrid.operators.scoring import Variant, top_k_items
    ctx = RecommenderData(spark, sf001)
    users, vectors = ctx.cut(ctx.active_sums), ctx.cut(ctx.vectors)
    one = top_k_items(users, vectors, 200, [Variant(0, 0)], N_SLOTS)
    many = top_k_items(users, vectors, 200, [Variant(0, 0)], N_SLOTS, users_per_block=2, items_per_block=7)
    assert _rows(one) == _rows(many)
