"""Near-duplicate documents by circulant MinHash, with exact confirmation.

A document is its set of word shingles.  One permutation scatters the shingles over
a ring of 2**32 places; a second one ranks the places.  Coordinate k of the
signature is the smallest rank of the document's places after turning the ring by k,
so two permutations serve for all coordinates.  Coordinates are banded; documents
that agree on a whole band become candidates, and every link is confirmed on the
full shingle sets.

Groups of copies stay linear: documents with the same set are represented by one of
them, and within a band bucket everyone is compared with one leader, the document that
shares its buckets with the most others (of a text and its edited copies, the text).
Documents of one leader that are still in different components are compared if they
differ from the leader in the same rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.arrays import mix, shingle_hashes, split_words, text_slices
from tastegrid.llm.graph import components, cut

SHINGLE = 5
BANDS = 24
ROWS_PER_BAND = 4
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _permute(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A one-to-one map of the 32-bit numbers: odd multiplications and folded shifts."""
    x = x * np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(13)
    return x


def signature_matrix(shingles: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """One row of ``length`` minima for each text that has shingles."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    places = _permute((shingles >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    rows = np.empty((length, len(starts)), np.uint32)
    for k in range(length):
        rows[k] = np.minimum.reduceat(_permute(places + np.uint32(k), 0x9E3779B1, 0x27D4EB2F), starts)
    return rows.T


def _distinct(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles sorted and without repeats."""
    parts = [np.unique(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return (np.concatenate(parts) if parts else shingles), np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            sets, offsets = _distinct(*shingle_hashes(split_words(part, fold_case=True), SHINGLE))
            sizes = np.diff(offsets)
            some = sizes > 0
            set_a, set_b = np.zeros((2, len(sizes)), np.uint64)
            lists = pa.array([None] * len(sizes), pa.list_(pa.int64()))
            if some.any():
                starts = offsets[:-1][some]
                set_a[some] = np.add.reduceat(sets, starts)
                set_b[some] = np.add.reduceat(mix(sets ^ np.uint64(0x5BD1E995)), starts)
                minima = signature_matrix(sets, offsets, BANDS * ROWS_PER_BAND).astype(np.uint64)
                keys = np.zeros((len(minima), BANDS), np.uint64)
                for row in range(ROWS_PER_BAND):
                    keys = mix(keys * np.uint64(31) + minima[:, row::ROWS_PER_BAND])
                ends = np.r_[0, np.cumsum(some * BANDS)].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, part.last - part.first).cast(pa.int64()), pa.array(sizes),
                 pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)), lists],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    sets = []
    for part in text_slices(texts):
        values, offsets = _distinct(*shingle_hashes(split_words(part, fold_case=True), SHINGLE))
        sets += [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    return sets


def confirm_links(texts: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 * intersection >= threshold * union.

    Texts meet ``b`` (the leader, possibly of very many pairs) in ordinary joins, whose hot
    keys adaptive execution splits.
    """
    joined = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
              .select("a", "b", "text_a", "text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                linked = []
                for x, y in zip(_shingle_sets(batch.column(2)), _shingle_sets(batch.column(3))):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= threshold * (len(x) + len(y) - both))
                yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return joined.mapInArrow(run, "a long, b long")


def meetings_by_difference(texts: DataFrame, compared: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) in different components that could reach the threshold, among documents with one leader.

    ``compared`` holds (first, component, leader): documents that share a bucket and so its
    leader.  Let D(x) be the shingles in which x and the leader differ; x and y differ
    exactly where D(x) and D(y) do.  Two sets of sizes n and m are linked when they differ in
    at most k (n + m) shingles, k = (100 - threshold) / (100 + threshold).  If x and y are
    linked and y is not linked to the leader, D(x) and D(y) therefore share more than
    (|D(x)| + k (|leader| - |x|)) / 2 shingles, and so one of the rarest that remain of D(x)
    when all but one of these are taken away.  Joining on those, as long as enough shingles follow
    that could be shared too, finds every such pair.  The many edited copies of one text, too different to be linked, hardly ever meet: their edits
    are their own.
    """
    less, more = 100 - threshold, 100 + threshold

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sets = list(zip(_shingle_sets(batch.column(3)), _shingle_sets(batch.column(4))))
                apart = [np.setxor1d(x, y, assume_unique=True) for x, y in sets]
                n = [len(d) for d in apart]
                near = [more * len(d) <= less * (len(x) + len(y)) for d, (x, y) in zip(apart, sets)]
                few = [len(d) - (more * len(d) + less * (len(y) - len(x))) // (2 * more) for d, (x, y) in zip(apart, sets)]
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n)].astype(np.int32)),
                                                 pa.array(np.concatenate(apart).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array([len(x) for x, _ in sets]), pa.array(n), pa.array(near), pa.array(few), lists],
                    names=["first", "component", "leader", "size", "apart", "near", "few", "shingles"])

    whole = texts.select(F.col("doc_id").alias("first"), F.col("text").alias("text"))
    leading = texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("leading"))
    rows = cut(compared.join(whole, "first").join(leading, "leader")
               .select("first", "component", "leader", "text", "leading")
               .mapInArrow(run, "first long, component long, leader long, size long, apart long, near boolean, few long, "
                            "shingles array<long>"))
    rows = rows.select("first", "component", "leader", "size", "apart", "near", "few", F.explode("shingles").alias("shingle"))
    met = rows.groupBy("leader", "shingle").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    rarest = Window.partitionBy("leader", "first").orderBy("n", "shingle")
    rows = (rows.join(met, ["leader", "shingle"]).withColumn("place", F.row_number().over(rarest))
            .withColumn("rare", F.col("place") <= F.col("few")))
    rows = cut(rows.where("low < high and (rare or not near)"))
    x, y = rows.where("rare").alias("x"), rows.where("not near").alias("y")
    # If this is the first shingle that both have, no more than it and what follows it can be shared.
    shared = 1 + F.least(F.col("x.apart") - F.col("x.place"), F.col("y.apart") - F.col("y.place"))
    differing = F.col("x.apart") + F.col("y.apart") - 2 * shared
    return (x.join(y, (F.col("x.leader") == F.col("y.leader")) & (F.col("x.shingle") == F.col("y.shingle"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (F.col("x.near") | (F.col("y.rare") & (F.col("x.first") < F.col("y.first"))))
                   & (differing * more <= (F.col("x.size") + F.col("y.size")) * less))
            .select(F.least("x.first", "y.first").alias("a"), F.greatest("x.first", "y.first").alias("b")).distinct())


def near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their sets of distinct 5-word shingles (A to Z in
    lower case) reach ``threshold`` percent similarity; shorter texts have one shingle.
    ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks
    that document.  Null, empty and wordless texts have no shingles and are linked with
    nothing.  Rows that repeat a doc_id count once (the smallest text of that id); rows
    without a doc_id are left out; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = docs.mapInArrow(_signatures, SIGNATURE_SCHEMA)
    signed = cut(signed.groupBy("doc_id").agg(F.min(F.struct("n_shingles", "set_a", "set_b", "bands")).alias("s"))
                 .select("doc_id", "s.*"))
    alike = ["n_shingles", "set_a", "set_b"]
    sets = cut(signed.where("n_shingles > 0").groupBy(*alike).agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands")))

    # A bucket's key carries its band, so buckets of different bands stay apart.
    rows = sets.select("first", F.posexplode("bands").alias("band", "key")).select("first", F.xxhash64("band", "key").alias("key"))
    buckets = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    crowd = cut(rows.join(buckets, "key"))
    central = crowd.groupBy("first").agg(F.sum("n").alias("met"))
    leaders = (crowd.join(central, "first").groupBy("key")
               .agg(F.max(F.struct("met", F.xxhash64("first"), "first")).getField("first").alias("b")))
    pairs = cut(crowd.join(leaders, "key").where("first <> b")
                .select(F.col("first").alias("a"), "b").distinct())
    texts = cut(docs.join(crowd.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
                .groupBy("doc_id").agg(F.min("text").alias("text")))
    links = cut(confirm_links(texts, pairs, threshold))
    found = components(links)

    # Leaders with members in several components: compare across them.
    placed = pairs.join(found, pairs.a == found.node, "left").select(
        F.col("a").alias("first"), F.coalesce("component", "a").alias("component"), F.col("b").alias("leader"))
    split = placed.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    tried = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = meetings_by_difference(texts, placed.join(split.select("leader"), "leader"), threshold).join(
        tried, ["a", "b"], "left_anti")
    rest = cut(rest)
    if not rest.isEmpty():
        more = cut(confirm_links(texts, rest, threshold))
        if not more.isEmpty():
            found = components(links.union(more))

    named = sets.join(found, sets["first"] == found.node, "left").select(
        *alike, F.coalesce("component", "first").alias("group_id"))
    return signed.join(named, alike, "left").select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("group_id", "doc_id")).alias("kept"))
