"""A small made-up city with every expected row written out, from raw tables to the crowding counts."""

import datetime as dt
import hashlib

import pytest

from tastegrid.operators import activity, evaluation, likes
from tastegrid.plans import data_jobs, jobs
from tastegrid.plans.context import RecommenderData
from tastegrid.plans.refresh import stage_counts
from tastegrid.sources.raw import SCHEMAS

STRIP, NORTH = (36.1147, -115.1728), (36.29, -115.3)    # cells 35 and 91


def business(business_id, point, categories, **attributes):
    row = {"business_id": business_id, "name": f"Name {business_id}", "city": "Las Vegas", "latitude": point[0],
           "longitude": point[1], "categories": categories, "open": True, "stars": 4.0, "type": "business"}
    return row | {"attributes": attributes or None}


def review(number, user, business_id, stars):
    return {"review_id": f"r{number}", "user_id": user, "business_id": business_id, "stars": stars, "date": "2020-01-01",
            "text": "made up", "type": "review"}


def post(number, created_at, point):
    return {"post_id": number, "created_at": created_at, "coordinates": point and [point[1], point[0]],
            "ingested_at": dt.datetime(2025, 3, 3, 20)}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("city")
    tables = {
        "businesses": [business("a", STRIP, ["Food", "Restaurants"], Alcohol="none"), business("b", NORTH, ["Restaurants"], Alcohol="full_bar"),
                       business("c", STRIP, ["restaurants"]), business("d", STRIP, None), business("e", (35.5, -115.2), ["Restaurants"]),
                       business("f", (40.0, -80.0), ["Restaurants"]), business("g", (None, None), ["Restaurants"])],
        "reviews": [review(1, "u", "a", 5), review(1, "u", "a", 5), review(2, "u", "a", 4), review(3, "u", "b", 3), review(4, "v", "b", 4),
                    review(5, "v", "c", 5), review(6, "v", "e", 5), review(7, "w", "a", None), review(8, "w", "zz", 5)],
        "geo_posts": [post(1, "Mon Mar 03 18:04:04 +0000 2025", STRIP), post(1, "Mon Mar 03 18:04:04 +0000 2025", STRIP),
                      post(2, "Tue Mar 04 18:59:59 +0000 2025", STRIP), post(3, "Mon Mar 03 19:00:00 +0000 2025", STRIP),
                      post(4, "Mon Mar 03 18:30:00 +0000 2025", (35.5, -115.2)), post(5, "Mon Mar 03 18:30:00 +0000 2025", None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_restaurants_and_the_study_area(spark, city):
    assert rows(jobs.restaurants(spark, city).select("business_id")) == [("a",), ("b",), ("e",), ("f",), ("g",)]
    assert rows(jobs.restaurants(spark, city).where("business_id = 'a'")) == [("a", "Name a", "Las Vegas", *STRIP)]
    assert rows(jobs.locate_restaurants(spark, city)) == [("a", 35), ("b", 91)]
    assert rows(stage_counts(RecommenderData(spark, city))) == [("businesses", 7), ("in_box", 3), ("in_grid", 2), ("restaurants", 5)]
    records = jobs.in_area_restaurant_records(spark, city).select("business_id", "name", "city")
    assert rows(records) == [("a", "Name a", "Las Vegas"), ("b", "Name b", "Las Vegas")]


def test_attribute_values_with_their_counts(spark, city):
    domains = jobs.attribute_domains(spark, city)
    assert rows(domains.where("field = 'Alcohol'").select("value", "n")) == [("full_bar", 1), ("none", 1)]
    assert rows(domains.where("field = 'Attire'").select("value", "n")) == [(None, 2)]


def test_reviews_and_likes(spark, city):
    ctx = RecommenderData(spark, city)
    assert rows(likes.positive_ratings(ctx.reviews).select("review_id")) == [(f"r{n}",) for n in (1, 2, 4, 5, 6, 8)]
    assert rows(jobs.in_area_reviews(spark, city).select("review_id")) == [(f"r{n}",) for n in (1, 2, 3, 4, 7)]
    assert rows(ctx.likes) == [("r1", "u", 5, "a"), ("r2", "u", 4, "a"), ("r4", "v", 4, "b")]
    assert rows(likes.users_with_likes(ctx.likes)) == [("u",), ("v",)]
    active = likes.active_users(ctx.likes, more_than=1)
    assert rows(active) == [("u", 2)]  # two likes of one restaurant both count
    assert rows(likes.active_user_likes(ctx.likes, active).select("review_id")) == [("r1",), ("r2",)]
    assert likes.active_users(ctx.likes, more_than=2).count() == 0


def test_lists_of_reviewed_businesses(spark, city):
    found = data_jobs.user_business_lists(spark, city).collect()
    assert sorted((r.user_id, r.business_ids, r.n_businesses) for r in found) == [
        ("u", ["a", "b"], 2), ("v", ["b", "c", "e"], 3), ("w", ["a", "zz"], 2)]


def test_crowding_counts(spark, city):
    ctx = RecommenderData(spark, city)
    assert rows(ctx.hour_counts) == [(18, 35, 2), (19, 35, 1)]
    assert rows(activity.posts_at_hour(ctx.hour_counts, 18)) == [(35, 2)]
    assert rows(activity.posts_at_hour(ctx.hour_counts, 3)) == []
    assert rows(activity.item_activity(ctx.area_keys, ctx.at_hour)) == [("a", 35, 2)]
    assert rows(activity.item_activity_or_zero(ctx.area_keys, ctx.at_hour)) == [("a", 35, 2, 0.02), ("b", 91, 0, 0.0)]
    many = spark.createDataFrame([(18, c, 1) for c in (9, 3, 7)] + [(17, 1, 1)], "hour int, cell int, n long")
    assert [tuple(r) for r in activity.preview_hour_counts(many, 18, n=2).collect()] == [(3, 1), (7, 1)]


def test_every_like_falls_on_one_side_of_the_split(spark):
    # md5('1|r0') begins with 8 hex digits whose value decides the side.
    ids = [f"r{n}" for n in range(60)]
    test = {i for i in ids if int(hashlib.md5(f"1|{i}".encode()).hexdigest()[:8], 16) % 10 == 9}
    split = evaluation.holdout_split(spark.createDataFrame([(i,) for i in ids], "review_id string")).collect()
    assert {r.review_id for r in split if r.side == "test"} == test and 0 < len(test) < 15
    assert {r.review_id for r in split if r.side == "train"} == set(ids) - test
