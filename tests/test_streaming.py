"""Streaming jobs: multi-batch runs with late and re-delivered posts, stopped and restarted."""

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tastegrid.session import shared_dir
from tastegrid.sources.store import new_run_id
from tastegrid.streaming import posts as sp

UTC = timezone.utc
T0 = datetime(2025, 3, 3, 10, 0, tzinfo=UTC)
IN_GRID = [-115.1728, 36.1147]      # [longitude, latitude] of cell 35
OFF_GRID = [-115.0, 36.1]           # in the box, off the grid
FAR = [-80.0, 25.0]                 # outside the box

SCHEMA = pa.schema([("post_id", pa.int64()), ("created_at", pa.string()),
                    ("coordinates", pa.list_(pa.float64())), ("place_name", pa.string()),
                    ("lang", pa.string()), ("text", pa.string()),
                    ("ingested_at", pa.timestamp("us", tz="UTC"))])


def post(pid, ts, point, ingested, created=None):
    # Made-up collected post for the test.
    text = created if created is not None else ts.strftime("%a %b %d %H:%M:%S +0000 %Y")
    return {"post_id": pid, "created_at": text, "coordinates": point, "place_name": None,
            "lang": "en", "text": "made-up post", "ingested_at": ingested}


def write_file(folder, name, rows):
    pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), f"{folder}/{name}.parquet")


def batches():
    m = timedelta(minutes=1)
    first = [post(1, T0 + 5 * m, IN_GRID, T0 + 5 * m), post(2, T0 + 10 * m, IN_GRID, T0 + 10 * m),
             post(3, T0 + 20 * m, OFF_GRID, T0 + 20 * m), post(4, T0 + 30 * m, FAR, T0 + 30 * m),
             post(5, T0 + 40 * m, None, T0 + 40 * m), post(6, T0 + 50 * m, IN_GRID, T0 + 50 * m, "undefined"),
             post(7, T0 + 70 * m, IN_GRID, T0 + 70 * m)]
    second = [post(2, T0 + 10 * m, IN_GRID, T0 + 10 * m),                 # re-delivery of a first-batch post
              post(8, T0 + 15 * m, IN_GRID, T0 + 170 * m),                # 2h50m late: window 10-11 still open
              post(9, T0 + 16 * m, IN_GRID, T0 + 190 * m),                # arrives after window end + 2h: dropped
              post(10, T0 + 200 * m, IN_GRID, T0 + 200 * m)]
    third = [post(11, T0 + 20 * m, IN_GRID, T0 + 400 * m),                # far too late
             post(12, T0 + 390 * m, IN_GRID, T0 + 401 * m), post(12, T0 + 390 * m, IN_GRID, T0 + 401 * m)]
    return [first, second, third]


def expected_windows(all_rows):
    seen, counts = set(), Counter()
    for r in all_rows:
        if r["post_id"] in seen or r["coordinates"] is None or r["created_at"] == "undefined":
            continue
        seen.add(r["post_id"])
        if r["coordinates"] != IN_GRID:
            continue
        ts = datetime.strptime(r["created_at"], "%a %b %d %H:%M:%S +0000 %Y").replace(tzinfo=UTC)
        start = ts.replace(minute=0, second=0, microsecond=0)
        if r["ingested_at"] <= start + timedelta(hours=3):
            counts[(start.replace(tzinfo=None), 35)] += 1
    return counts


def test_window_counts_survive_restarts(spark):
    base = f"{shared_dir(spark)}/stream-{new_run_id()}"
    feed = f"{base}/feed"
    os.makedirs(feed)
    rows = []
    for i, batch in enumerate(batches()):
        write_file(feed, f"f{i}", batch)
        rows += batch
        stream = sp.read_post_stream(spark, feed, files_per_trigger=1)
        sp.run_to_end(sp.start_window_counts(stream, f"{base}/windows", f"{base}/ckpt", finished_path=f"{base}/done"))
    got = {(r.window_start, r.cell): r.n for r in sp.current_window_counts(spark, f"{base}/windows").collect()}
    assert got == dict(expected_windows(rows))
    finished = [(r.window_start, r.cell, r.n) for r in spark.read.parquet(f"{base}/done").collect()]
    newest = max(w for w, _ in got)
    assert sorted(finished) == sorted((w, c, n) for (w, c), n in got.items() if w <= newest - timedelta(hours=3))


def test_box_filter_and_archive_are_exactly_once(spark):
    base = f"{shared_dir(spark)}/stream-{new_run_id()}"
    feed = f"{base}/feed"
    os.makedirs(feed)
    rows = []
    for i, batch in enumerate(batches()):
        write_file(feed, f"f{i}", batch)
        rows += batch
        stream = sp.read_post_stream(spark, feed, files_per_trigger=1)
        sp.run_to_end(sp.start_in_box_filter(stream, f"{base}/box", f"{base}/ckpt-box"),
                      *sp.start_archive(stream, f"{base}/archive", f"{base}/bad", f"{base}/ckpt-archive"))
    in_box = sorted(r.post_id for r in spark.read.parquet(f"{base}/box").collect())
    assert in_box == sorted({r["post_id"] for r in rows if r["coordinates"] in (IN_GRID, OFF_GRID)})
    archived = sorted(r.post_id for r in spark.read.parquet(f"{base}/archive").collect())
    assert archived == sorted({r["post_id"] for r in rows if r["coordinates"] is not None
                               and r["created_at"] != "undefined"})
    reasons = sorted(r.reason for r in spark.read.parquet(f"{base}/bad").collect())
    assert reasons == ["bad_time", "no_point"]


def test_live_lists_use_the_newest_hour(spark, sf001):
    from pyspark.sql import functions as F

    from tastegrid.operators import ranking
    from tastegrid.plans.context import RecommenderData
    from tastegrid.plans.refresh import saved_tables
    from tastegrid.streaming.jobs import start_live_recommendations

    ctx = RecommenderData(spark, sf001)
    base = f"{shared_dir(spark)}/live-{new_run_id()}"
    feed = f"{base}/feed"
    os.makedirs(feed)
    rows = []
    for i, batch in enumerate(batches()):
        write_file(feed, f"f{i}", batch)
        rows += batch
        stream = sp.read_post_stream(spark, feed, files_per_trigger=1)
        sp.run_to_end(start_live_recommendations(ctx, stream, base))
    live = ctx.store.load("live_recommendations")
    profiles, vectors, keys = saved_tables(ctx, "user_profiles", "item_vectors", "area_keys")
    windows = expected_windows(rows)
    newest = max(w for w, _ in windows)
    assert {r.window_start for r in live.select("window_start").distinct().collect()} == {newest}
    at_hour = spark.createDataFrame([(c, n) for (w, c), n in windows.items() if w == newest], "cell int, n bigint")
    users = profiles.select("user_id", "sums", F.col("n_likes").alias("n"))
    cands = ranking.candidates_with_counts(vectors, keys, ranking.single_hour_counts(at_hour), 1)
    expected = ranking.recommend_adjusted(users, cands, 200, 100)
    got = live.select("user_id", "rank", "business_id", "score")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def many_files(folder, n=6):
    """A backlog of ``n`` made-up files, each with posts of the same two days."""
    os.makedirs(folder)
    hours = [T0 + timedelta(hours=h) for h in range(0, 40, 4)]
    for i in range(n):
        write_file(folder, f"f{i}", [post(100 * i + j, t, IN_GRID, t) for j, t in enumerate(hours)])
    return 2, n * len(hours)


def files_by_day(path):
    return {d: len([f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")]) for d in os.listdir(path) if "=" in d}


def sinks_of(spark, folder):
    from tastegrid.plans.context import RecommenderData

    return f"{RecommenderData(spark, str(folder)).work_dir}/streams"


def test_box_filter_takes_a_backlog_at_once(spark, tmp_path):
    from tastegrid.streaming import jobs

    days, n = many_files(f"{tmp_path}/geo_posts.parquet")
    assert jobs.geo_post_stream_filter(spark, str(tmp_path)).count() == n
    files = files_by_day(f"{sinks_of(spark, tmp_path)}/in_box_posts/out")
    assert len(files) == days and max(files.values()) <= 2


def test_window_counts_take_a_backlog_at_once(spark, tmp_path):
    from tastegrid.streaming import jobs

    days, n = many_files(f"{tmp_path}/geo_posts.parquet")
    assert jobs.live_cell_hour_counts(spark, str(tmp_path)).groupBy().sum("n").first()[0] == n
    base = f"{sinks_of(spark, tmp_path)}/cell_hour_windows"
    assert len([f for f in os.listdir(f"{base}/checkpoint/commits") if f.isdigit()]) == 1
    assert list(files_by_day(f"{base}/windows/counts").values()) == [1] * days


def test_live_lists_are_ranked_once_for_a_backlog(spark, sf001, tmp_path):
    from tastegrid.plans.context import RecommenderData
    from tastegrid.streaming import jobs

    many_files(f"{tmp_path}/geo_posts.parquet")
    for name in ("businesses", "reviews"):
        os.symlink(f"{sf001}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    assert jobs.live_crowding_recommendations(spark, str(tmp_path)).count() > 0
    assert len(RecommenderData(spark, str(tmp_path)).store.runs("live_recommendations")) == 1


def test_archive_takes_a_backlog_at_once(spark, tmp_path):
    from tastegrid.streaming import jobs

    days, n = many_files(f"{tmp_path}/geo_posts.parquet")
    assert jobs.post_archive_stream(spark, str(tmp_path)).count() == n
    files = files_by_day(f"{sinks_of(spark, tmp_path)}/post_archive/archive")
    assert len(files) == days and max(files.values()) <= 2
