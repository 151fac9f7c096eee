import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tastegrid.llm import recompression, suffix_repeats

from .conftest import sha, words

DOCS = "doc_id long, text string"


def made_up_copies(seed: int, n: int):
    """Documents that share passages, runs of one word, and whole texts."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(30, 140))) for _ in range(12)]
    passages += ["x " * 120, "p q " * 60]
    rows = []
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.6 else " ".join(f"{i}u{rng.random():.4f}" for _ in range(40))
                 for _ in range(rng.randint(0, 6))]
        rows.append((rng.randint(-10 ** 12, 10 ** 12), rng.choice(["\n", " ", "  "]).join(parts)))
    return rows


def brute_word_repeats(rows):
    first = {}
    split = {i: words(t) for i, t in rows}
    for i in sorted(split):
        for p in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][p:p + 50]), i)
    out = []
    for i, w in split.items():
        gone = set()
        for p in range(len(w) - 49):
            if first[tuple(w[p:p + 50])] != i:
                gone.update(range(p, p + 50))
        out.append((i, len(w), len(gone), sha(" ".join(x for n, x in enumerate(w) if n not in gone))))
    return sorted(out)


@pytest.mark.parametrize("slice_bytes", [3000, 4 << 20])
def test_word_repeats_equal_brute_force(spark, odd_texts, monkeypatch, slice_bytes):
    monkeypatch.setattr(recompression, "SLICE_BYTES", slice_bytes)
    rows = odd_texts + made_up_copies(1, 150)
    docs = spark.createDataFrame(rows, DOCS).withColumn("spans", F.lit("clash")).repartition(5)
    assert sorted(map(tuple, recompression.remove_repeats(docs).collect())) == brute_word_repeats(rows)


def test_word_repeats_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, recompression.remove_repeats(docs).collect())) == brute_word_repeats(rows)
    assert recompression.remove_repeats(docs.limit(0)).count() == 0


# -- byte strings ------------------------------------------------------------------
def brute_byte_repeats(rows):
    first = {}
    raw = {i: (t or "").encode() for i, t in rows}
    for i in sorted(raw):
        for p in range(len(raw[i]) - 99):
            first.setdefault(raw[i][p:p + 100], (i, p))
    out = []
    for i, data in raw.items():
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if first[data[p:p + 100]] != (i, p):
                gone[p:p + 100] = b"\1" * 100
        spans = gone.replace(b"\0", b" ").split()
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), len(spans), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("slice_bytes", [3000, 2 << 20])
def test_byte_repeats_equal_brute_force(spark, odd_texts, monkeypatch, slice_bytes):
    monkeypatch.setattr(suffix_repeats, "SLICE_BYTES", slice_bytes)
    rows = odd_texts + made_up_copies(2, 150)
    docs = spark.createDataFrame(rows, DOCS).withColumn("spans", F.lit("clash")).repartition(5)
    assert sorted(map(tuple, suffix_repeats.remove_repeats(docs).collect())) == brute_byte_repeats(rows)


def test_keys_of_a_single_row_are_left_out():
    import pyarrow as pa
    from tastegrid.llm.repeats import repeated_keys
    rows = [(1, 10), (2, 11), (2, 12), (2, 13), (3, 14), (4, 15), (4, 15)]
    for size in range(1, 8):
        batches = [pa.RecordBatch.from_pylist([{"key": k, "doc_id": d} for k, d in rows[i:i + size]])
                   for i in range(0, len(rows), size)]
        out = [(r["key"], r["doc_id"]) for b in repeated_keys(iter(batches)) for r in b.to_pylist()]
        assert out == [(2, 11), (2, 12), (2, 13), (4, 15), (4, 15)]
    assert not list(repeated_keys(iter([])))


def test_colliding_hashes_change_nothing(monkeypatch):
    import numpy as np
    rows = [(i, t) for i, t in made_up_copies(3, 40) if t]
    import pyarrow as pa
    from tastegrid.llm.arrays import text_slices
    part = next(text_slices(pa.array([t for _, t in rows])))
    pieces = suffix_repeats.cut_pieces(part, np.array([i for i, _ in rows]), np.zeros(0, np.uint64))
    expected = suffix_repeats.later_windows(pieces)
    assert (expected == suffix_repeats._later_by_bytes(pieces)).all() and expected.any()
    monkeypatch.setattr(suffix_repeats.PrefixHashes, "of", lambda self, begin, length: np.zeros(len(begin), np.uint64))
    assert (suffix_repeats.later_windows(pieces) == expected).all()


def test_byte_repeats_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 400")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, suffix_repeats.remove_repeats(docs).collect())) == brute_byte_repeats(rows)
    assert suffix_repeats.remove_repeats(docs.limit(0)).count() == 0


# -- words that a polynomial hash modulo 2**64 takes for equal, and repeated rows -----------
def patterned_words():
    """Two made-up words of 2,048 letters that follow the Thue-Morse sequence, one with its letters exchanged."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_patterned_words_stay_apart(spark):
    from tastegrid.llm.circulant_minhash import near_duplicates
    one, other = patterned_words()
    rest = " ".join(f"w{i}" for i in range(49))
    docs = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{other} {rest}"), (3, " ".join([one] * 6)), (4, " ".join([other] * 6))], DOCS)
    assert {r.n_removed for r in recompression.remove_repeats(docs).collect()} == {0}
    assert all(r.kept for r in near_duplicates(docs.where("doc_id > 2")).collect())


def test_every_copy_of_a_repeated_row_keeps_its_bytes(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "before " + text), (3, text * 2), (3, text * 2)], DOCS)
    for parts in (1, 4):
        rows = sorted((r.doc_id, r.n_removed) for r in suffix_repeats.remove_repeats(docs.repartition(parts)).collect())
        n = len(text)
        assert rows == [(1, 0), (1, 0), (2, n), (3, 2 * n), (3, 2 * n)]
