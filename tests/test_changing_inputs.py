"""Jobs over raw files that change between runs: new results, nothing lost, nothing counted twice."""

import shutil

import pytest
from pyspark.sql import functions as F

from tastegrid.plans import data_jobs, jobs, refresh
from tastegrid.sources.store import new_run_id
from tastegrid.streaming import jobs as stream_jobs

TABLES = ["businesses", "reviews", "geo_posts", "user_lines", "probe_profiles"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def replace_table(spark, source, folder, name, keep):
    """Put the source's rows that satisfy ``keep`` in the place of a copied table."""
    part = f"{folder}-{name}-{new_run_id()}"
    spark.read.parquet(f"{source}/{name}.parquet").where(keep).coalesce(1).write.parquet(part)
    file = next(r[0] for r in spark.read.parquet(part).select("_metadata.file_path").limit(1).collect())
    shutil.copyfile(file.removeprefix("file:"), f"{folder}/{name}.parquet")


@pytest.fixture
def copied(spark, sf001, tmp_path):
    for name in TABLES:
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_results_follow_the_raw_files(spark, sf001, copied):
    full = {f: f(spark, copied).count() for f in (data_jobs.reviews_per_business, jobs.active_users)}
    replace_table(spark, sf001, copied, "reviews", F.col("date") < "2016")
    n = spark.read.parquet(f"{copied}/reviews.parquet").select("review_id").distinct().count()
    assert data_jobs.reviews_per_business(spark, copied).agg(F.sum("n")).first()[0] == n
    active = {r.user_id for r in jobs.active_users(spark, copied).collect()}
    assert len(active) < full[jobs.active_users]
    assert {r.user_id for r in jobs.recommend_adjusted(spark, copied).select("user_id").distinct().collect()} == active


def test_merges_take_rows_that_arrive_later(spark, sf001, copied):
    replace_table(spark, sf001, copied, "reviews", F.crc32("review_id") % 2 == 0)
    replace_table(spark, sf001, copied, "geo_posts", F.col("post_id") % 3 > 0)
    assert rows(jobs.incremental_profile_upsert(spark, copied)) == rows(jobs.user_vector_sums(spark, copied))
    jobs.hourly_counts_merge(spark, copied)
    for name in ("reviews", "geo_posts"):
        replace_table(spark, sf001, copied, name, F.lit(True))
    for _ in range(2):
        assert rows(jobs.incremental_profile_upsert(spark, copied)) == rows(jobs.user_vector_sums(spark, sf001))
        assert rows(jobs.hourly_counts_merge(spark, copied)) == rows(jobs.cell_hour_counts(spark, sf001))


def test_merged_sums_follow_changed_listings(spark, sf001, copied):
    jobs.incremental_profile_upsert(spark, copied)
    replace_table(spark, sf001, copied, "businesses", F.crc32("business_id") % 3 > 0)
    assert rows(jobs.incremental_profile_upsert(spark, copied)) == rows(jobs.user_vector_sums(spark, copied))


def test_streams_read_a_folder_and_late_files(spark, sf001, tmp_path):
    posts = spark.read.parquet(f"{sf001}/geo_posts.parquet")
    # The newest rows arrive first, in a folder of part files.
    posts.repartitionByRange(3, F.col("ingested_at").desc()).write.parquet(f"{tmp_path}/geo_posts.parquet")
    archive = stream_jobs.post_archive_stream(spark, str(tmp_path))
    assert rows(archive.select("post_id")) == rows(jobs.clean_geo_posts(spark, sf001).select("post_id"))
    boxed = stream_jobs.geo_post_stream_filter(spark, str(tmp_path))
    assert rows(boxed) == rows(stream_jobs.geo_post_stream_filter(spark, sf001))
    windows = rows(stream_jobs.live_cell_hour_counts(spark, sf001))
    assert windows and rows(stream_jobs.live_cell_hour_counts(spark, str(tmp_path))) == windows
    shuffled = tmp_path / "shuffled"
    posts.repartition(4, "post_id").write.parquet(f"{shuffled}/geo_posts.parquet")
    assert rows(stream_jobs.live_cell_hour_counts(spark, str(shuffled))) == windows


def test_live_lists_start_after_any_first_job(spark, copied):
    jobs.recommend_adjusted(spark, copied)
    assert stream_jobs.live_crowding_recommendations(spark, copied).count() > 0


def test_evaluation_tables_without_active_users(spark, sf0001):
    assert [tuple(r)[2] for r in jobs.evaluate_holdout_recall(spark, sf0001).collect()] == [0] * 4
    assert jobs.recall_by_user_threshold(spark, sf0001).count() == 4
    assert [r.mean_recall for r in jobs.recall_at_k_curve(spark, sf0001).collect()] == [None] * 6
    assert jobs.penalty_divisor_sweep(spark, sf0001).count() == 12


def test_named_table_is_not_overwritten_unasked(spark, sf0001):
    name = "likes_" + new_run_id().replace("-", "_")
    saved = data_jobs.save_and_reload_likes(spark, sf0001, table=name, replace=False)
    assert rows(saved) == rows(jobs.in_area_likes(spark, sf0001))
    with pytest.raises(ValueError, match="exists already"):
        data_jobs.save_and_reload_likes(spark, sf0001, table=name, replace=False)
    assert data_jobs.save_and_reload_likes(spark, sf0001, table=name).count() == saved.count()


def test_one_users_list_equals_the_full_run(spark, sf001):
    everyone = jobs.recommend_adjusted(spark, sf001)
    one = rows(jobs.recommend_for_user(spark, sf001))
    assert one and one == rows(everyone.where(F.col("user_id") == one[0][0]))
    assert jobs.recommend_for_user(spark, sf001, user_id="nobody").count() == 0


def test_a_users_list_depends_on_its_own_parameters(spark, sf001):
    jobs.refresh_recommendations(spark, sf001, more_than=15)
    active = {r.user_id for r in jobs.active_users(spark, sf001).collect()}
    other = jobs.recommend_adjusted(spark, sf001, more_than=15).where(~F.col("user_id").isin(list(active))).first().user_id
    assert jobs.recommend_for_user(spark, sf001, user_id=other).count() == 0
    assert jobs.recommend_for_user(spark, sf001, user_id=other, more_than=15).count() > 0


def test_a_stopped_refresh_leaves_the_old_tables_in_use(spark, copied, monkeypatch):
    before = rows(jobs.recommend_for_user(spark, copied))
    monkeypatch.setattr(refresh, "rank", lambda *_: 1 / 0)
    replace_table(spark, copied, copied, "reviews", F.crc32("review_id") % 3 > 0)
    with pytest.raises(ZeroDivisionError):
        jobs.refresh_recommendations(spark, copied)
    monkeypatch.undo()
    assert rows(jobs.recommend_for_user(spark, copied)) == before
