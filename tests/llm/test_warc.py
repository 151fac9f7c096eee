"""Web archives: an exact round trip, every way to cut them, and a reader that knows nothing of the writer."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from tastegrid.llm import warc

PAGES = "page_id long, url string, html string, payload string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected_rows(rows, min_bytes=0):
    best = {}
    for page_id, _, html, _ in rows:
        if page_id is not None:
            best[html or ""] = max(page_id, best.get(html or "", page_id))
    out = []
    for page_id, _, html, _ in rows:
        size, first = len((html or "").encode()), best.get(html or "")
        revisit = size >= min_bytes and first is not None and page_id != first
        out.append((page_id, size, digest(html), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=str)


@pytest.fixture
def pages():
    """Invented pages: equal payloads, nulls, empty and long ones, control characters, archive bytes inside a text."""
    rng = random.Random(4)
    noise = "".join(rng.choice("abcdefghij<>é ") for _ in range(400_000))
    rows = [(i, f"http://site{i % 7}.example/{i}", rng.choice([f"<p>{i}</p>", "<p>same</p>", noise[:rng.randint(0, 3000)]]), "x")
            for i in range(300)]
    return rows + [(1000, None, None, None), (1001, "", "", "x"), (1001, "", "", "x"), (1002, "http://a\r\nWARC-Type: x", noise, "x"),
                   (1003, "é ü", noise, "x"), (None, "u", "<p>same</p>", "x"), (None, "u", "only here", "x"), (-4, "u", "\r\n\r\nWARC/1.1", "x")]


def test_pages_come_back_from_their_archives(spark, tmp_path, pages):
    df = spark.createDataFrame(pages, PAGES).repartition(5)
    got = warc.archived_pages(df, str(tmp_path / "a")).collect()
    assert sorted([tuple(r) for r in got], key=str) == expected_rows(pages)


def test_payloads_addresses_and_smaller_pages(spark, tmp_path, pages):
    folder = f"file://{tmp_path}/a"
    spark.dataSource.register(warc.WarcSource)
    marked = warc.mark_revisits(spark.createDataFrame(pages, PAGES), min_bytes=12)
    marked.write.format("warc").option("archive_bytes", 4000).mode("append").save(folder)
    rows = spark.read.format("warc").option("split_bytes", 999).load(folder).collect()
    types = {(r.payload_bytes, r.payload_digest, r.record_type) for r in rows}
    assert types == {row[1:4] for row in expected_rows(pages, min_bytes=12)}
    kept = sorted(bytes(r.payload).decode() for r in rows if r.record_type == "response")
    assert set(kept) == {html or "" for _, _, html, _ in pages}
    assert "http://a%0D%0AWARC-Type: x" in {r.target_uri for r in rows}


def test_every_range_owns_the_records_that_start_in_it():
    # Made up, with the gzip mark inside payloads that hardly compress.
    rng = random.Random(8)
    payloads = [rng.randbytes(rng.randint(0, 90)) + b"\x1f\x8b\x08" + rng.randbytes(30) for _ in range(40)]
    records = [warc.record_bytes(i, "u", p, None, "2020-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    data = b"".join(records)
    starts = [sum(map(len, records[:i])) for i in range(len(records))]
    file = io.BytesIO(data)
    for size in (1, 64, 777, len(data)):
        seen = []
        for at in range(0, len(data), size):
            own = [warc.record_fields(r)["payload"] for r in warc.owned_records(file, at, min(at + size, len(data)))]
            assert own == [p for s, p in zip(starts, payloads) if at <= s < at + size]
            seen += own
        assert seen == payloads


def test_archives_follow_the_standard_and_damage_is_reported(spark, tmp_path):
    spark.dataSource.register(warc.WarcSource)
    rows = [(1, "http://a.example/", "<p>x</p>", None), (2, "http://b.example/", "<p>x</p>", None)]
    warc.mark_revisits(spark.createDataFrame(rows, PAGES)).coalesce(1).write.format("warc").mode("append").save(str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    text = gzip.decompress(path.read_bytes()).decode()
    assert text.count("WARC/1.1\r\n") == 2 and "WARC-Refers-To: <urn:page:2>" in text
    assert not list(tmp_path.glob("*.part"))
    broken = path.read_bytes()[:-9]
    with pytest.raises(ValueError, match="has no end"):
        list(warc.owned_records(io.BytesIO(broken), 0, len(broken)))


def test_no_pages(spark, tmp_path):
    assert warc.archived_pages(spark.createDataFrame([], PAGES), str(tmp_path / "none")).collect() == []
