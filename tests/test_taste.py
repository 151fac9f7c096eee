"""Profile drift, taste segments, reasons and predicted ratings, with expected values written out."""

import datetime
import math

import pytest

from tastegrid.functions.features import N_SLOTS
from tastegrid.operators import profiles, ranking, ratings, segments
from tastegrid.operators.likes import real_day
from tastegrid.plans import taste_jobs


def vector(*slots):
    return [int(i in slots) for i in range(N_SLOTS)]


@pytest.fixture
def vectors(spark):
    return spark.createDataFrame([("a", vector(0, 1)), ("b", vector(1, 2)), ("c", vector(5))],
                                 "business_id string, vector array<int>")


def cut(df):
    return df.checkpoint()


def test_only_real_days_count(spark):
    days = ["2024-02-29", "2023-02-29", "2024-2-1", "12024-01-01", "", None]
    found = spark.createDataFrame([(d,) for d in days], "date string").select(real_day("date")).collect()
    assert [r[0] for r in found] == [datetime.date(2024, 2, 29)] + [None] * 5


def test_drift_compares_recent_with_all_likes(spark, vectors):
    old, new = datetime.date(2020, 1, 1), datetime.date(2024, 1, 1)
    likes = spark.createDataFrame(
        [("u", "a", new), ("u", "b", old), ("same", "a", new), ("same", "b", new), ("past", "a", old), ("past", "a", None),
         ("idle", "a", new)], "user_id string, business_id string, day date")
    rows = {r.user_id: tuple(r)[1:] for r in profiles.profile_drift(likes, vectors, old, more_than=1).collect()}
    # u: recent profile has slots 0 and 1; over all likes slots 0 and 2 stand at one half.
    assert rows == {"u": (2, 1, pytest.approx(math.sqrt(0.5))), "same": (2, 2, 0.0), "past": (2, 0, None)}
    undated = profiles.profile_drift(likes, vectors, None, more_than=1).collect()
    assert {r.n_recent for r in undated} == {0}


def test_reasons_are_the_most_shared_features(spark, vectors):
    sums = [0] * N_SLOTS
    sums[0], sums[1], sums[2] = 2, 4, 4
    users = spark.createDataFrame([("u", sums, 4)], "user_id string, sums array<bigint>, n bigint")
    lists = spark.createDataFrame([("u", 1, "b"), ("u", 2, "a"), ("u", 3, "c")],
                                  "user_id string, rank int, business_id string")
    rows = sorted(map(tuple, ranking.recommendation_reasons(lists, users, vectors).collect()))
    assert rows == [("u", 1, 1, "b", 1, 1.0), ("u", 1, 2, "b", 2, 1.0), ("u", 2, 1, "a", 1, 1.0), ("u", 2, 2, "a", 0, 0.5)]
    assert len(ranking.recommendation_reasons(lists, users, vectors, top=1).collect()) == 2


def test_predicted_stars(spark):
    schema = "user_id string, business_id string, stars int"
    learn = spark.createDataFrame([("u", "a", 5), ("v", "a", 3), ("v", "b", 1)], schema)
    targets = spark.createDataFrame([("x", "a"), ("x", "new"), ("v", "b")], "user_id string, business_id string")
    rows = {(r.user_id, r.business_id): r.predicted for r in ratings.predict_stars(learn, targets, cut, prior=0).collect()}
    # Mean 3; a is 1 above, b 2 below; v rates a 1 lower than that and b as expected.
    assert rows == pytest.approx({("x", "a"): 4.0, ("x", "new"): 3.0, ("v", "b"): 1.0})
    unlearnt = ratings.predict_stars(learn.limit(0), targets, cut).collect()
    assert [r.predicted for r in unlearnt] == [3.0] * 3


def test_few_different_profiles_get_a_segment_each(spark):
    rows = [("a", [0.0, 1.0]), ("b", [0.0, 1.0]), ("c", [1.0, 0.0]), ("d", [0.5, 0.5])]
    users = spark.createDataFrame(rows, "user_id string, profile array<double>")
    found = {r.user_id: r for r in segments.taste_segments(users, cut, width=2).collect()}
    assert found["a"].segment == found["b"].segment and {r.segment for r in found.values()} == {0, 1, 2}
    assert [found[u].size for u in "abcd"] == [2, 2, 1, 1] and {r.distance for r in found.values()} == {0.0}
    assert segments.taste_segments(users.limit(0), cut, width=2).count() == 0


def test_segments_hold_the_nearest_users(spark):
    points = [(f"{x}-{i}", [x + i / 100, 0.0]) for x in range(3) for i in range(10)]
    users = spark.createDataFrame(points, "user_id string, profile array<double>")
    rows = segments.taste_segments(users, cut, k=3, width=2).collect()
    assert {r["size"] for r in rows} == {10}
    assert all(r.distance == pytest.approx(abs(int(r.user_id[2:]) - 4.5) / 100) for r in rows)


def test_text_exports_give_cells_and_vectors(spark, tmp_path):
    fields = ["null"] * 63
    fields[0], fields[3], fields[23] = "true", "full_bar", "2"
    points = ["[x,36.01,-115.34]", "[y,null,-115.34]", "[z,north,-115.34]", "[w,36.01]", "[far,40.0,-115.34]"]
    attributes = [f"[{name},{','.join(fields)}]" for name in ("x", "y", "far")] + ["[x,true]"]
    for name, lines in (("points", points), ("attributes", attributes)):
        (tmp_path / name).write_text("\n".join(lines))
    row, = taste_jobs.area_from_text(spark, f"{tmp_path}/points", f"{tmp_path}/attributes", f"{tmp_path}/bad").collect()
    assert tuple(row) == ("x", 36.01, -115.34, 0, vector(0, 6, 34))
    assert {r.value for r in spark.read.text(f"{tmp_path}/bad").collect()} == {"[z,north,-115.34]", "[w,36.01]", "[x,true]"}
