"""Saved tables, text layouts and line numbering: round trips lose nothing."""

from tastegrid.session import shared_dir
from tastegrid.sources import text
from tastegrid.sources.store import TableStore, new_run_id


def _folder(spark, name):
    return f"{shared_dir(spark)}/{name}-{new_run_id()}"


def test_store_serves_newest_committed_run(spark):
    root = _folder(spark, "store")
    store = TableStore(spark, root)
    store.save("t", spark.range(3))
    store.save("t", spark.range(5))
    # A write without a commit marker, as left by a stopped run, stays invisible.
    spark.range(100).write.parquet(store.data_path("t", "r99999999T999999999999-stopped"))
    fresh = TableStore(spark, root)
    assert fresh.load("t").count() == 5
    assert not fresh.exists("missing")


def test_tuple_layouts_round_trip_and_reject(spark):
    base = _folder(spark, "tuples")
    cells = spark.createDataFrame([("b1", 35), ("b-2_x", 0)], "business_id string, cell int")
    vecs = spark.createDataFrame([("b1", [0, 1, 1]), ("b-2_x", [1, 0, 0])], "business_id string, vector array<int>")
    counts = spark.createDataFrame([(18, 35, 40), (0, 99, 1)], "hour int, cell int, n bigint")
    text.write_lines(text.format_id_cell(cells), f"{base}/c")
    text.write_lines(text.format_id_vector(vecs), f"{base}/v")
    text.write_lines(text.format_hour_cell_count(counts), f"{base}/h")
    c, bad_c = text.parse_id_cell(text.read_lines(spark, f"{base}/c"))
    v, bad_v = text.parse_id_vector(text.read_lines(spark, f"{base}/v"))
    h, bad_h = text.parse_hour_cell_count(text.read_lines(spark, f"{base}/h"))
    assert sorted(c.collect()) == sorted(cells.collect())
    assert sorted(v.collect()) == sorted(vecs.collect())
    assert sorted(h.collect()) == sorted(counts.collect())
    assert bad_c.count() == bad_v.count() == bad_h.count() == 0
    junk = spark.createDataFrame([("(b1,x)",), ("(b1,List(1, 2)",), ("((1,2),)",), ("",)], "value string")
    assert text.parse_id_cell(junk)[0].count() == 0
    assert text.parse_id_vector(junk)[0].count() == 0
    assert text.parse_hour_cell_count(junk)[0].count() == 0


def test_key_value_export_is_sorted_and_numbered(spark):
    base = _folder(spark, "kv")
    keys = [f"k{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(reversed(keys))], "k string, n long").repartition(7)
    text.write_key_value(df, "k", "n", base)
    numbered = text.read_numbered_lines(spark, base, lambda d: d.checkpoint(eager=True))
    got = [(r.line_no, r.line) for r in numbered.orderBy("line_no").collect()]
    assert got == [(i + 1, f"{k}\t{499 - i}") for i, k in enumerate(keys)]


def test_lines_are_numbered_as_they_stand(spark):
    base = _folder(spark, "unsorted")
    spark.createDataFrame([("c",), ("a",), ("b",)], "value string").coalesce(1).write.text(base)
    numbered = text.read_numbered_lines(spark, base, lambda d: d.checkpoint(eager=True))
    assert sorted(map(tuple, numbered.collect())) == [(1, "c"), (2, "a"), (3, "b")]


def test_command_line_lists_every_job():
    from tastegrid.__main__ import available_jobs
    found = available_jobs()
    for name in ["recommend_adjusted", "refresh_recommendations", "load_user_records", "live_cell_hour_counts",
                 "user_home_cells", "cell_hour_weekly_counts", "rank_for_profile"]:
        assert name in found
    assert "adjusted_lists" not in found
