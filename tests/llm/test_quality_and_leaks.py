"""The quality classifier on labels it has not seen, and benchmark leaks against a plain search of all windows."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tastegrid.llm import benchmark_leaks, line_crf

from .conftest import words

DOCS = "doc_id long, text string, score string"


def test_quality_of_documents_that_were_not_learnt(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    model = line_crf.fit_on_labels(docs, labels)
    judged = line_crf.score_documents(docs, model).join(labels, "doc_id").where("held_out")
    right, good, n = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg("quality"), F.count("*")).first()
    assert n > 100 and right > 0.95 > good
    # Labels of held-out documents change nothing.
    turned = labels.withColumn("quality", F.when(line_crf.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    again = line_crf.fit_on_labels(docs, turned)
    assert (again.weights == model.weights).all()


def test_quality_of_odd_texts(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in odd_texts] + [(None, "words", "x"), (4, "words", "x")], DOCS)
    unlearnt = line_crf.fit_on_labels(docs, spark.createDataFrame([], "doc_id long, quality int"))
    rows = line_crf.score_documents(docs, unlearnt).collect()
    assert len(rows) == docs.count() and {r.score for r in rows} == {0.5}
    assert line_crf.score_documents(docs.limit(0), unlearnt).count() == 0


def shingles(w):
    return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))


def plain_leaks(docs, items):
    """(doc, item, highest similarity) over all windows as long as the item, or the whole of a shorter text."""
    found = {}
    for item_id, item in items:
        its = words(item.lower())
        for doc_id, text in docs:
            own = words((text or "").lower())
            for start in range(max(1, len(own) - len(its) + 1)):
                a, b = shingles(own[start:start + len(its)]), shingles(its)
                both = (a & b).total()
                if len(its) >= 5 and both and both / (a.total() + b.total() - both) >= 0.8:
                    found[doc_id, item_id] = max(found.get((doc_id, item_id), 0), both / (a.total() + b.total() - both))
    return found


def test_leaks_equal_a_search_of_all_windows(spark, odd_texts):
    # Invented benchmark items and texts that hold them whole, slightly changed, or too much changed.
    rng = random.Random(12)
    items = [(i, " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 40)}" for _ in range(rng.randint(15, 90)))) for i in range(12)]
    docs = list(odd_texts)
    for i in range(80):
        own = items[i % 12][1].split()
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(len(own))] = "changed"
        own = own[:len(own) - rng.choice([0, 0, 2, 9])]
        around = [f"x{rng.randint(0, 99)}" for _ in range(60)]
        docs.append((100 + i, " ".join(around[:rng.randint(0, 60)] + own + around[:rng.randint(0, 9)]).upper()))
    df = spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(3)
    bench = spark.createDataFrame([*items, (50, "four words are few"), (51, None), (None, "no id " * 9)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks.find_leaks(df, bench).collect()}
    expected = plain_leaks(docs, items)
    assert 10 < len(expected) < 80
    assert {k: round(v, 9) for k, v in found.items()} == {k: round(v, 9) for k, v in expected.items()}
    kept = {r.doc_id for r in benchmark_leaks.drop_leaks(df, bench).collect()}
    assert kept == {i for i, _ in docs} - {i for i, _ in expected}
    assert benchmark_leaks.find_leaks(df.limit(0), bench).count() == benchmark_leaks.find_leaks(df, bench.limit(0)).count() == 0


def test_leaks_do_not_depend_on_how_many_pairs_are_looked_up_at_once(monkeypatch):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(99)) for _ in range(20))) for i in range(30)]
    texts = pa.array([f"before {text} after" for _, text in items] + [None, "", items[3][1] + " and " + items[4][1]])
    finder = benchmark_leaks.LeakFinder(items)
    whole = list(finder.find(texts))
    assert {(row, item) for row, item, *_ in whole} == {(i, i) for i in range(30)} | {(32, 3), (32, 4)}
    for pairs in (1, 100):
        monkeypatch.setattr(benchmark_leaks, "CHUNK_PAIRS", pairs)
        assert list(finder.find(texts)) == whole
