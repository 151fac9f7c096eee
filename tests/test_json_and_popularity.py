"""JSON exports give the same results as Parquet tables; the list of most liked restaurants."""

import json

import pytest

from tastegrid.operators import evaluation
from tastegrid.operators.likes import most_liked
from tastegrid.plans import jobs
from tastegrid.sources import raw
from tests.oracle import spark_rows


def test_jobs_accept_imported_json(spark, sf0001, tmp_path):
    for name in ("businesses", "reviews"):
        raw.read_table(spark, sf0001, name).write.json(f"{tmp_path}/{name}.json")
    raw.import_json(spark, str(tmp_path), f"{tmp_path}/tables")
    for job in (jobs.locate_restaurants, jobs.item_vectors, jobs.user_vector_sums):
        assert spark_rows(job(spark, f"{tmp_path}/tables")) == spark_rows(job(spark, sf0001))


def test_json_fields(spark, tmp_path):
    lines = [{"name": 'A "b",\n\u00e9 ', "business_id": "x", "categories": [], "attributes": {"Parking": {}}},
             {"business_id": "y", "latitude": 36, "attributes": {"Price Range": 2}}]
    (tmp_path / "b.json").write_text("\n".join(map(json.dumps, lines)))
    x, y = raw.json_scan(spark, f"{tmp_path}/b.json", raw.BUSINESS_SCHEMA).orderBy("business_id").collect()
    assert (x.name, x.categories, x.attributes["Parking"]["lot"]) == ('A "b",\n\u00e9 ', [], None)
    assert x.attributes["Parking"] is not None and x.attributes["Ambience"] is None
    assert (y.name, y.categories, y.latitude, y.attributes["Price Range"]) == (None, None, 36.0, 2)
    (tmp_path / "b.json").write_text('{"business_id": "x"')  # cut off on purpose
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        raw.json_scan(spark, f"{tmp_path}/b.json", raw.BUSINESS_SCHEMA).collect()


def test_most_liked_leaves_out_test_likes_and_serves_all_users(spark):
    items = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "business_id string")
    liked = spark.createDataFrame([("b",)] * 3 + [("c",)] * 2 + [("a",)], "business_id string")
    test = spark.createDataFrame([("r1", "u", "b"), ("r2", "u", "b"), ("r3", "v", "d")],
                                 "review_id string, user_id string, business_id string")
    popular = most_liked(items, liked, test.where("business_id = 'b'"), 3)
    assert spark_rows(popular) == [("a", 2), ("b", 3), ("c", 1)]
    recalls = evaluation.recall_by_user(evaluation.holdout_hits(test, popular, (2, 3), on=("business_id",)))
    assert {(r.user_id, r.k): r.recall for r in recalls.collect()} == {
        ("u", 2): 0.0, ("u", 3): 1.0, ("v", 2): 0.0, ("v", 3): 0.0}


def test_popularity_table_has_all_rows_without_active_users(spark, sf0001):
    rows = jobs.compare_with_popularity(spark, sf0001).collect()
    assert sorted((r.method, r.k, r.users, r.mean_recall) for r in rows) == [
        (m, k, 0, None) for m in ("popular", "profile") for k in (10, 50, 100, 200)]
