"""Distance joins, crowding around restaurants, unusual hours and linked listings, against plain versions."""

import datetime as dt
import math
import random

import pytest

from tastegrid.operators import activity, linking, nearby


def cut(df):
    return df.checkpoint()


def metres(a, b):
    half = (math.sin(math.radians(b[0] - a[0]) / 2) ** 2
            + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


@pytest.mark.parametrize("latitude", [0.0, 36.1, -70.0])
def test_neighbouring_bins_hold_every_near_pair(spark, latitude):
    rng = random.Random(3)
    points = [(i, latitude + rng.uniform(-0.01, 0.01), rng.uniform(-0.01, 0.01)) for i in range(250)]
    df = spark.createDataFrame([*points, (900, None, 0.0), (901, latitude, math.nan)], "id int, latitude double, longitude double")
    here, there = nearby.with_bin(df, 300), nearby.with_near_bins(df, 300)
    there = there.selectExpr("id AS other", "latitude AS lat_b", "longitude AS lon_b", "bin")
    found = here.join(there, "bin").where(nearby.great_circle("latitude", "longitude", "lat_b", "lon_b") <= 300)
    pairs = [(r.id, r.other) for r in found.select("id", "other").collect()]
    expected = {(a, b) for a, *p in points for b, *q in points if metres(p, q) <= 300}
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_crowding_counts_posts_within_the_radius(spark):
    degree = 111_194.93  # metres to a degree of latitude
    items = spark.createDataFrame([("edge", 36.0304168, -115.2), ("twin", 36.0304168, -115.2), ("lonely", 36.2, -115.2)],
                                  "business_id string, latitude double, longitude double")
    at = dt.datetime(2025, 3, 3, 18, 30)
    posts = [(1, at, 36.0304168 + 499 / degree, -115.2), (2, at, 36.0304168 - 499 / degree, -115.2),
             (3, at, 36.0304168 + 501 / degree, -115.2), (4, at.replace(hour=3), 36.0304168, -115.2),
             (5, at + dt.timedelta(days=1), 36.0304168, -115.2), (6, at, math.nan, -115.2)]
    clean = spark.createDataFrame(posts, "post_id long, ts timestamp, latitude double, longitude double")
    for bound in (100, 0):  # broadcast, then shuffled
        rows = {(r.business_id, r.hour): (r.n, r.penalty)
                for r in activity.crowding_near(items, clean, max_broadcast_rows=bound).collect()}
        assert len(rows) == 72
        assert {k: v for k, v in rows.items() if v[0]} == {
            (b, h): (n, n / 100) for b in ("edge", "twin") for h, n in ((18, 3), (3, 1))}


def test_a_burst_is_unusual_and_the_first_week_only_compares(spark):
    start = dt.datetime(2025, 3, 3, 20)
    posts = [(day, 5) for day in range(7)] + [(7, 14), (8, 13), (10, 60)]
    rows = [(day * 1000 + i, start + dt.timedelta(days=day, minutes=i % 60), 36.01, -115.34) for day, n in posts for i in range(n)]
    rows.append((99_999, start + dt.timedelta(days=9, hours=-4), 36.01, -115.34))
    clean = spark.createDataFrame(rows, "post_id long, ts timestamp, latitude double, longitude double")
    found = {(r.window_start - start).total_seconds() / 86400: (r.n, round(r.expected, 6), r.unusual)
             for r in activity.unusual_crowds(clean).collect()}
    # Day 8 expects (6 * 5 + 14) / 7 posts; day 10 has one day without any among the seven before.
    assert found == {7: (14, 5.0, True), 8: (13, round(44 / 7, 6), False), 10: (60, round((4 * 5 + 14 + 13) / 7, 6), True),
                     9 - 4 / 24: (1, 0.0, False)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_that_are_alike_share_a_telling_pair(spark):
    rng = random.Random(6)
    names = ["", "a", "aaaaaaaaaa", "aaaaaaaa"]
    for _ in range(150):
        name = [rng.choice("ab c") for _ in range(rng.randint(1, 24))]
        names.append("".join(name))
        for _ in range(rng.randint(0, len(name) // 4)):
            at = rng.randrange(len(name) + 1)
            name[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        names.append("".join(name))
    df = spark.createDataFrame([(n,) for n in names], "name string")
    pairs = {r.name: set(r.pairs) for r in df.select("name", linking.telling_pairs("name").alias("pairs")).collect()}
    for a in names:
        for b in names:
            if 5 * edits(a, b) <= max(len(a), len(b)):
                assert pairs[a] & pairs[b], (a, b)


def test_listings_are_linked_as_by_comparing_all(spark):
    rng = random.Random(9)
    rows = []
    for i in range(220):
        name = rng.choice(["Taco Palace", "taco  palace ", "Taco Palaca", "Noodle Bar", "Nodle Bar", "Café Ünal", "café ünal!", "A", "B"])
        rows.append((f"b{i:03d}", name, 36 + rng.randint(0, 12) * 0.0004, -115 + rng.randint(0, 3) * 0.0004))
    rows += [("x1", "Taco Palace", None, -115.0), ("x2", "Taco Palace", math.nan, -115.0), ("x3", "Only One", 30.0, -100.0)]
    plain = [(i, " ".join(n.lower().split()), (la, lo)) for i, n, la, lo in rows[:-3]]
    group = {i: i for i, _, _ in plain}
    changed = True
    links = [(a[0], b[0]) for a in plain for b in plain if a[0] < b[0] and metres(a[2], b[2]) <= 100
             and 5 * edits(a[1], b[1]) <= max(len(a[1]), len(b[1]))]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    df = spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double")
    found = {r.business_id: (r.restaurant_id, r.listings) for r in linking.link_listings(df, cut).collect()}
    assert found == {i: (g, sizes[g]) for i, g in group.items() if sizes[g] > 1}
    assert linking.link_listings(df.limit(0), cut).collect() == []
