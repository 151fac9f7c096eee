"""Small hand-built cases for the operators, including odd rows."""

import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastegrid.functions.features import N_SLOTS, item_vector
from tastegrid.functions.flags import true_flags
from tastegrid.functions.geo import grid_cell, in_box
from tastegrid.functions.hashing import md5_prefix_int
from tastegrid.functions.posts import parse_created_at
from tastegrid.operators import evaluation, profiles, users
from tastegrid.operators.scoring import Variant, top_k_items
from tastegrid.sources.raw import ATTRIBUTES_TYPE


def test_grid_cells_and_box_edges(spark):
    pts = [(36.0, -115.34807), (36.1147, -115.1728), (36.30, -115.01), (35.99, -115.2), (36.1, -115.0),
           (None, -115.2), (float("nan"), -115.2), (35.0, -116.0), (37.0, -114.0), (37.0001, -115.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [(r.cell, r.inside) for r in df.select(grid_cell("lat", "lon").alias("cell"),
                                                 F.coalesce(in_box("lat", "lon"), F.lit(False)).alias("inside"))
           .collect()]
    assert [c for c, _ in got] == [0, 35, 99, -1, -1, -1, -1, -1, -1, -1]
    assert [b for _, b in got] == [True, True, True, True, True, False, False, True, True, False]


def _attrs(spark, rows):
    schema = T.StructType([T.StructField("business_id", T.StringType()),
                           T.StructField("attributes", ATTRIBUTES_TYPE)])
    return spark.createDataFrame(rows, schema)


def test_item_vector_edge_cases(spark):
    rows = [("all_null", None),
            ("zero_levels", {"Alcohol": "none", "Smoking": "no", "Wi-Fi": "no", "BYOB/Corkage": "no"}),
            ("three", {"Alcohol": "full_bar", "Price Range": 2, "Wi-Fi": "free"}),
            ("unknown", {"Attire": "unknown", "Good For": {"dessert": True}})]
    got = {r.business_id: r.v for r in _attrs(spark, rows).select("business_id", item_vector().alias("v")).collect()}
    assert all(len(v) == N_SLOTS == 78 for v in got.values())
    assert sum(got["all_null"]) == 0
    assert [i for i, x in enumerate(got["zero_levels"]) if x] == [11]
    assert [i for i, x in enumerate(got["three"]) if x] == [6, 34, 43]
    # Unknown levels encode as zeros; Good For leaves follow Ambience (9) and Dietary Restrictions (7).
    assert [i for i, x in enumerate(got["unknown"]) if x] == [45 + 9 + 7 + 2]


def test_true_flags_follow_typed_values(spark):
    rows = [("b1", {"Parking": {"lot": True}, "Alcohol": "full_bar"}),
            ("b2", {"Parking": {"garage": True}, "Has TV": True, "Good For": {"dinner": True, "dessert": True}}),
            ("b3", None)]
    got = {r.business_id: r.f for r in _attrs(spark, rows).select("business_id", true_flags().alias("f")).collect()}
    assert got == {"b1": [], "b2": ["parking", "dinner", "has tv"], "b3": []}


def test_vector_sums_pad_ragged_vectors(spark):
    df = spark.createDataFrame([("u", [1, 2]), ("u", [3])], "user_id string, vector array<int>")
    row = profiles.vector_sums(df, width=2).collect()[0]
    assert row.sums == [4, 2] and row.n == 2


RANK_USERS = [("u1", [3, 1, 2], 3), ("u2", [1, 2, 1], 2)]
RANK_ITEMS = [("A", [1, 0, 1], [40]), ("B", [1, 1, 0], [40]), ("C", [0, 1, 1], [0]), ("D", [0, 0, 0], [120])]


@pytest.mark.parametrize("blocks", [(2048, 16384), (1, 1), (1, 2)])
def test_top_k_ranking_with_and_without_penalty(spark, blocks):
    users_df = spark.createDataFrame(RANK_USERS, "user_id string, sums array<bigint>, n bigint")
    items_df = spark.createDataFrame(RANK_ITEMS, "business_id string, vector array<int>, counts array<bigint>")
    ranked = top_k_items(users_df, items_df, 4, [Variant(0, 0), Variant(1, 100, 0)], 3, n_counts=1,
                         users_per_block=blocks[0], items_per_block=blocks[1])
    got = {}
    for r in ranked.collect():
        got.setdefault((r.variant, r.user_id), []).append((r.rank, r.business_id, r.key))
    order = {k: [b for _, b, _ in sorted(v)] for k, v in got.items()}
    assert order[(0, "u1")] == ["A", "B", "C", "D"]
    assert order[(0, "u2")] == ["B", "C", "A", "D"]
    assert order[(1, "u1")] == ["A", "C", "B", "D"]
    assert order[(1, "u2")] == ["C", "B", "A", "D"]
    keys = {(k[1], b): key for k, v in got.items() if k[0] == 1 for _, b, key in v}
    assert [keys[("u1", i)] for i in "ABCD"] == [380, 280, 300, -360]
    assert [keys[("u2", i)] for i in "ABCD"] == [120, 220, 300, -240]


def test_top_k_cut_keeps_lowest_ids_among_ties(spark):
    users_df = spark.createDataFrame([("u", [1], 1)], "user_id string, sums array<bigint>, n bigint")
    items_df = spark.createDataFrame([(f"i{j:02d}", [1]) for j in range(20)], "business_id string, vector array<int>")
    ranked = top_k_items(users_df, items_df, 5, [Variant(0, 0)], 1, items_per_block=3)
    assert [r.business_id for r in ranked.orderBy("rank").collect()] == ["i00", "i01", "i02", "i03", "i04"]


def test_rating_histogram_buckets(spark):
    df = spark.createDataFrame([(f"u{i}", x) for i, x in enumerate([0.0, 3.0, 3.99, 4.99, 5.0])],
                               "user_id string, average_stars double")
    got = {r.bucket: r.n for r in users.rating_histogram(df).collect()}
    assert got == {0: 1, 3: 2, 4: 1, 5: 1}


def test_recall_thresholds_are_exact(spark):
    lists = spark.createDataFrame([("u", "A", 1), ("u", "B", 2)], "user_id string, business_id string, rank int")
    test = spark.createDataFrame([(f"r{i}", "u", b) for i, b in enumerate("ACCDD")] + [("x", "nolist", "A")],
                                 "review_id string, user_id string, business_id string")
    recalls = evaluation.recall_by_user(evaluation.holdout_hits(test, lists, [200]))
    got = {r.user_id: (r.n_test, r.hits, r.recall) for r in recalls.collect()}
    assert got == {"u": (5, 1, 0.2), "nolist": (1, 0, 0.0)}
    counts = {r.threshold: (r.users, r.of) for r in evaluation.recall_threshold_counts(recalls).collect()}
    assert counts == {0.1: (1, 2), 0.2: (1, 2)}


def test_split_hash_matches_md5_prefix(spark):
    ids = ["abc", "X-_9", "é", ""]
    df = spark.createDataFrame([(i,) for i in ids], "review_id string")
    got = [r.h for r in df.select(md5_prefix_int("1", "review_id").alias("h")).collect()]
    assert got == [int(hashlib.md5(f"1|{i}".encode()).hexdigest()[:8], 16) for i in ids]


def test_created_at_parsing(spark):
    texts = ["Mon Mar 03 18:04:04 +0000 2025", "Tue Mar 03 18:04:04 +0000 2025", "Mon Feb 30 18:04:04 +0000 2025",
             "undefined", "", "Mon Mar 03 18:04:04 +0100 2025"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_created_at("t").alias("ts")).collect()]
    assert got[0] == datetime(2025, 3, 3, 18, 4, 4)
    assert got[1:] == [None] * 5


def test_user_lines_are_typed_and_quarantined(spark):
    # Made-up user export lines for the test, some deliberately malformed.
    lines = [' {"user_id": "a", "name": "Soup, \\"Salad\\" \\u00e9", "average_stars": 4, "elite": [2010]} ',
             '{"user_id": "b", "average_stars": "4.0", "friends": ["a", "c"]}',
             '{"user_id": 12, "average_stars": 3.5}', "{}", "not json", '{"user_id": "d", "average_stars": 3.81',
             '{"user_id": "a", "name": "Soup, \\"Salad\\" \\u00e9", "average_stars": 4, "elite": [2010]}']
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    recs = {r.user_id: r for r in users.load_user_records(df).collect()}
    assert set(recs) == {"a", "b"}
    assert recs["a"].name == 'Soup, "Salad" é' and recs["a"].average_stars == 4.0 and recs["a"].elite == [2010]
    assert recs["b"].average_stars is None and recs["b"].n_friends == 2 and recs["b"].elite == []
    bad = sorted((r.value, r.reason) for r in users.invalid_user_lines(df).collect())
    assert sorted(r for _, r in bad) == ["no_user_id", "no_user_id", "unparseable", "unparseable"]
    fields = users.user_line_fields(df).collect()
    assert len(fields) == len(lines)
    assert [f.user_id for f in fields] == ["a", "b", None, None, None, None, "a"]


def test_rank_for_profile_matches_brute_force(spark):
    from tastegrid.operators.ranking import rank_for_profile
    vecs = [("b%02d" % i, [(i >> j) & 1 for j in range(78)]) for i in range(24)]
    weights = {1: [0.0] * 78, 2: [0.1, 0.2, 0.3, 0.3] + [None] * 3, 3: [0.5] * 80}
    probes = spark.createDataFrame([(k, f"p{k}", w) for k, w in weights.items()],
                                   "profile_id bigint, label string, weights array<double>")
    vectors = spark.createDataFrame(vecs, "business_id string, vector array<int>")
    got = {(r.profile_id, r.business_id): (r.score, r.rank)
           for r in rank_for_profile(probes, vectors, lambda d: d.checkpoint(eager=True)).collect()}
    for pid, w in weights.items():
        w = [0.0 if x is None else x for x in w[:78]]
        scores = {b: sum(a * v for a, v in zip(w, vec)) for b, vec in vecs}
        for b, sc in scores.items():
            better = sum(1 for o, so in scores.items()
                         if so > sc + 1e-9 or (abs(so - sc) <= 1e-9 and o < b))
            assert got[(pid, b)][1] == better + 1
            assert math.isclose(got[(pid, b)][0], sc, abs_tol=1e-9)


def test_size_check_sends_no_rows_to_one_task(spark, monkeypatch):
    from tastegrid.operators.joins import has_at_most
    df = spark.range(0, 100, 1, 4)
    monkeypatch.setattr(type(df), "limit", lambda *_: pytest.fail("a limit gathers the rows of all partitions"))
    assert has_at_most(df, 100) and not has_at_most(df, 99)


def test_scoring_hands_on_long_results_in_portions(monkeypatch):
    import numpy as np
    import pandas as pd

    from tastegrid.operators import scoring

    monkeypatch.setattr(scoring, "SCORES_AT_ONCE", 20)
    users = pd.DataFrame({"user_id": list("abcdefgh"), "sums": [np.array([i, 1]) for i in range(8)], "n": [1] * 8})
    items = pd.DataFrame({"business_id": list("vwxyz"), "vector": [np.array([1, i]) for i in range(5)],
                          "counts": [np.array([0, i]) for i in range(5)]})
    hours = tuple(scoring.Variant(h, 100, h) for h in range(2))
    lists = list(scoring._topk_block_fn(3, hours, 2, True, 2)(users, items))
    pairs = list(scoring._pairs_block_fn(2, "sums")(users, items))
    assert [len(p) for p in lists] == [12] * 4 and [len(p) for p in pairs] == [20] * 2
    assert len(pd.concat(lists).drop_duplicates(["variant", "user_id", "rank"])) == 8 * 2 * 3


def test_items_are_copied_only_for_as_many_buckets_as_keep_cores_busy(spark):
    from tastegrid.operators.scoring import _blocks
    users, items = spark.range(8).selectExpr("string(id) AS user_id"), spark.range(40).selectExpr("string(id) AS business_id")
    cores = spark.sparkContext.defaultParallelism
    _, copies, buckets, blocks = _blocks(users, items, 4000, 4 * cores * 1000, 8192, 1000, 200)
    assert blocks == 4 * cores and buckets == 1 and copies.count() == 40


def test_sums_of_active_users_leave_out_no_like(spark):
    rows = [("u", b) for b in "aabc"] + [("v", "a"), ("v", "b"), ("v", "x"), ("v", "x")] + [("w", "c")] * 3
    likes = spark.createDataFrame(rows, "user_id string, business_id string")
    vectors = spark.createDataFrame([("a", [1, 0]), ("b", [1, 1]), ("c", [0, 1])], "business_id string, vector array<int>")
    every = profiles.user_vector_sums(likes, vectors).where("n > 2")
    active = profiles.active_user_sums(likes, vectors, 2)
    assert sorted(map(tuple, active.collect())) == sorted(map(tuple, every.collect()))
    assert {r.user_id: r.n for r in active.collect()} == {"u": 4, "w": 3}
