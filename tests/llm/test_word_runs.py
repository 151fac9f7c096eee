"""Repeating stretches against a plain search over all periods."""

import random
from functools import cache

from tastegrid.llm.word_runs import collapse_runs, summarise_runs

from .conftest import sha, words


@cache
def plain_runs(text):
    """Every maximal stretch with its smallest period, tried one by one."""
    own, found = words(text), []
    for period in range(1, len(own) // 3 + 1):
        start = 0
        while start + period < len(own):
            end = start
            while end + period < len(own) and own[end] == own[end + period]:
                end += 1
            length = end - start + period
            stretch = own[start:start + length]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end > start and length >= max(24, 3 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(text):
    gone = {i for start, length, period in plain_runs(text) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words(text)) if i not in gone)


def made_up_texts():
    """Invented texts full of repeats: short and long periods, overlaps, broken and touching runs."""
    rng = random.Random(5)
    texts = [None, "", " \n\t", "once", "tick " * 23, "tick " * 24, "a b " * 100, "é\x0bü " * 20, "a\x1cb c " * 9]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            period = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(1, 30))]
            parts += (period * 12)[:rng.randint(1, 150)] + [rng.choice("axyz") for _ in range(rng.choice([0, 0, 1, 4]))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    rows = list(enumerate(texts)) + [(9, texts[9]), (None, texts[10])]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, runs string, period int")
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row, (doc_id, text) in zip(sorted(got, key=lambda r: (r.doc_id is None, r.doc_id)),
                                   sorted(rows, key=lambda r: (r[0] is None, r[0]))):
        assert row.doc_id == doc_id
        assert [tuple(r) for r in row.runs] == plain_runs(text)
        assert row.collapsed == plain_collapse(text)


def test_summary_names_the_run_with_most_periods(spark):
    # Made up: 10 periods of 3 words, then 12 periods of 2, then 24 words of period 2 again.
    text = "a b c " * 10 + "stop " + "x y " * 12 + "go " + "p q " * 12
    row = summarise_runs(collapse_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 31, 24, 2, 12000)
    assert row[0].runs_sha256 == sha("0,30,3\n31,24,2\n56,24,2\n")
    assert row[0].collapsed_sha256 == sha("a b c stop x y go p q")
    assert row[1][:6] == (2, 0, None, None, None, None)
    assert row[1].runs_sha256 == row[1].collapsed_sha256 == sha("")


def test_a_very_long_text_and_an_empty_table(spark):
    # Invented: 300,000 words of three kinds in no order, with one period of 40,000 words three times over.
    rng = random.Random(1)
    block = [rng.choice("uvw") for _ in range(40_000)]
    text = " ".join([rng.choice("uvw") for _ in range(180_000)] + ["|"] + block * 3)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    runs = [tuple(r) for r in collapse_runs(docs).first().runs]
    assert (180_001, 120_000, 40_000) in runs
    assert summarise_runs(collapse_runs(docs.limit(0))).collect() == []

