"""Lists from other people's likes, varied lists, feature effects and error bars."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tastegrid.functions.features import N_SLOTS
from tastegrid.operators import companions, evaluation, ratings, variety


def vector(*slots):
    return [int(i in slots) for i in range(N_SLOTS)]


def test_active_users_weigh_less_in_pairs(spark, monkeypatch):
    monkeypatch.setattr(companions, "LIKES_PER_TASK", 2)  # so that u's likes are cut into portions
    rows = [("u", b) for b in "abcde"] + [("v", "a"), ("v", "b"), ("v", "b"), ("w", "a"), ("w", "c"), ("x", "a")]
    likes = spark.createDataFrame(rows, "user_id string, business_id string")
    found = [tuple(r) for r in companions.also_liked(likes, k=3).where("business_id in ('a', 'd')").orderBy("business_id", "rank").collect()]
    assert found == [("a", 1, "b", 2, 1.25), ("a", 2, "c", 2, 1.25), ("a", 3, "d", 1, 0.25),
                     ("d", 1, "a", 1, 0.25), ("d", 2, "b", 1, 0.25), ("d", 3, "c", 1, 0.25)]
    every = companions.also_liked(likes, k=99).groupBy("business_id").sum("weight").collect()
    # Before the cut a restaurant's weights add up to its users with two likes or more.
    assert {r[0]: pytest.approx(r[1]) for r in every} == {"a": 3, "b": 2, "c": 2, "d": 1, "e": 1}


def test_friends_likes_are_counted_once_each(spark):
    # Made-up export lines: repeats, a number among the friends, a user as their own friend, no array, no id.
    lines = ['{"user_id": "u", "friends": ["f", "g", "f", 7, null, "u", "nobody"]}', '{"user_id": "u", "friends": ["h"]}',
             '{"user_id": "f", "friends": "g"}', '{"user_id": "h"}', '{"friends": ["f"]}', "not json"]
    friends = companions.friendships(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert sorted(map(tuple, friends.collect())) == [("u", "f"), ("u", "g"), ("u", "h"), ("u", "nobody")]
    likes = spark.createDataFrame([("f", "b"), ("f", "b"), ("g", "b"), ("h", "c"), ("g", "a"), ("u", "z")], "user_id string, business_id string")
    found = companions.liked_by_friends(friends, likes, k=2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [("u", 1, "b", 2), ("u", 2, "a", 1)]


def test_friends_votes_are_shuffled_once_by_user(spark):
    rng = random.Random(7)
    people, places = [f"p{n}" for n in range(30)] + [None], [f"b{n}" for n in range(12)] + [None]
    # Everyone names p0; some rows lack a person or a restaurant, and some likes come twice.
    named = {(u, rng.choice(people)) for u in people for _ in range(6)} | {(u, "p0") for u in people}
    liked = [(rng.choice(people), rng.choice(places)) for _ in range(150)] + [("p0", b) for b in places]
    found = companions.liked_by_friends(spark.createDataFrame(sorted(named, key=str), "user_id string, friend_id string"),
                                        spark.createDataFrame(liked + liked[:40], "user_id string, business_id string"), k=5)
    votes = Counter((u, b) for u, f in named for g, b in set(liked) if f is not None and f == g and b is not None)
    expected = [(u, rank, b, n) for u in people for rank, (n, b) in
                enumerate(sorted(((n, b) for (v, b), n in votes.items() if v == u), key=lambda x: (-x[0], x[1]))[:5], 1)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*business_id", plan)


def plain_order(rows):
    """rows: (rank, score, set of slots) in rank order; returns ranks in the new order with their likeness."""
    low, high = min(r[1] for r in rows), max(r[1] for r in rows)
    match = {r[0]: (r[1] - low) / (high - low) if high > low else 0.0 for r in rows}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    placed, left = [(rows[0], None)], rows[1:]
    while left:
        near = {r[0]: max(alike(r[2], p[2]) for p, _ in placed) for r in left}
        best = max(match[r[0]] - near[r[0]] for r in left)
        chosen = next(r for r in left if match[r[0]] - near[r[0]] >= best - 1e-9)
        placed.append((chosen, near[chosen[0]]))
        left = [r for r in left if r is not chosen]
    return [(r[0], near) for r, near in placed]


def test_varied_lists_equal_a_plain_version(spark):
    rng = random.Random(4)
    kinds = {f"i{n}": set(rng.sample(range(N_SLOTS), rng.randint(0, 6))) | ({70} if n % 3 else set()) for n in range(60)}
    kinds["i0"] = kinds["i1"] = set()
    lists = {f"u{u}": [(rank, rng.choice([1.0, 0.5, -0.2]) - rank / 8 * (u % 2), item) for rank, item in
                       enumerate(rng.sample(sorted(kinds), size), 1)] for u, size in enumerate([1, 2, 40, 60, 7])}
    df = spark.createDataFrame([(u, *row) for u, rows in lists.items() for row in rows],
                               "user_id string, rank int, score double, business_id string")
    vectors = spark.createDataFrame([(i, vector(*s)) for i, s in kinds.items()], "business_id string, vector array<int>")
    got = {}
    for r in variety.vary_recommendations(df, vectors).orderBy("user_id", "new_rank").collect():
        assert r.business_id == lists[r.user_id][r.rank - 1][2] and r.new_rank == len(got.setdefault(r.user_id, [])) + 1
        got[r.user_id].append((r.rank, r.likeness))
    for user, rows in lists.items():
        expected = plain_order([(rank, score, kinds[item]) for rank, score, item in rows])
        assert [r for r, _ in got[user]] == [r for r, _ in expected]
        assert [x for _, x in got[user][1:]] == pytest.approx([x for _, x in expected[1:]]) and got[user][0][1] is None


def test_effects_minimise_the_stated_sum(spark):
    rng = random.Random(8)
    kinds = {f"i{n}": rng.sample(range(6), 3) for n in range(12)}
    rows = [(f"i{rng.randrange(12)}", rng.randint(1, 5)) for _ in range(200)]
    df = spark.createDataFrame(rows, "business_id string, stars long")
    vectors = spark.createDataFrame([(i, vector(*s)) for i, s in kinds.items()], "business_id string, vector array<int>")
    got = ratings.feature_star_effects(df.repartition(3), vectors).orderBy("slot").collect()
    # Least squares with one further row for each effect, which draws it towards 0.
    design = np.r_[[[1, *vector(*kinds[i])] for i, _ in rows], np.eye(N_SLOTS + 1)[1:]]
    best = np.linalg.lstsq(design, np.r_[[s for _, s in rows], np.zeros(N_SLOTS)], rcond=None)[0]
    assert [r.effect for r in got] == pytest.approx(best[1:], abs=1e-9) and got[0].base == pytest.approx(best[0])
    assert [r.ratings for r in got] == [sum(s in kinds[i] for i, _ in rows) for s in range(N_SLOTS)]
    assert ratings.feature_star_effects(df.limit(0), vectors).collect() == []


def recalls(spark, values):
    return spark.createDataFrame([(f"u{i}", 100, float(v)) for i, v in enumerate(values)], "user_id string, k int, recall double")


def test_error_bars_cover_the_true_mean_and_ignore_order(spark):
    rng = np.random.default_rng(5)
    covered = 0
    for _ in range(40):
        row, none = evaluation.recall_error_bars(recalls(spark, rng.binomial(10, 0.3, 60) / 10)).collect()
        covered += row.low <= 0.3 <= row.high
        assert row.low < row.mean_recall < row.high and tuple(none) == (200, 0, None, None, None)
    assert covered >= 34  # 38 expected
    values = [i / 7 for i in range(8)] * 3
    one, two = (evaluation.recall_error_bars(recalls(spark, v).repartition(p)).first() for v, p in ((values, 1), (values[::-1], 5)))
    assert one == two
    same = evaluation.recall_error_bars(recalls(spark, [1 / 3] * 9)).first()
    assert same.low == pytest.approx(1 / 3) == same.high == same.mean_recall


def test_error_bars_lie_between_the_allowed_quantiles(spark):
    values = np.array([0.0, 0.0, 0.25, 0.5, 1.0])
    every = np.sort(values[np.stack(np.meshgrid(*[range(5)] * 5)).reshape(5, -1)].mean(axis=0))  # all 3125 resamples
    row = evaluation.recall_error_bars(recalls(spark, values)).first()
    at = lambda q: every[int(q * len(every))]
    assert at(0.01) <= row.low <= at(0.05) and at(0.95) <= row.high <= at(0.99)


def test_pairs_of_likes_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(companions, "LIKES_PER_TASK", 100)
    rng = random.Random(6)
    lists = {f"u{u}": rng.sample(range(150), size) for u, size in enumerate([140, 90, 30, 9, 2, 2, 1])}
    likes = spark.createDataFrame([(u, f"b{b}") for u, some in lists.items() for b in some], "user_id string, business_id string")
    found = companions.also_liked(likes, k=4)
    grouped = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert not any("other_id" in line for line in grouped)
    weights = {}
    for some in lists.values():
        for a in some:
            for b in set(some) - {a}:
                users, weight = weights.setdefault(f"b{a}", {}).get(f"b{b}", (0, 0))
                weights[f"b{a}"][f"b{b}"] = users + 1, weight + 1 / (len(some) - 1)
    expected = {(a, rank, b, n, round(w, 9)) for a, others in weights.items() for rank, (b, (n, w)) in
                enumerate(sorted(others.items(), key=lambda x: (-round(x[1][1], 10), x[0]))[:4], 1)}
    assert {(*r[:4], round(r[4], 9)) for r in found.collect()} == expected
