"""Exact top-k search by inner product with MaxScore pruning.

Every vector component becomes an integer weight.  A dimension and a sign form a
term; its posting list holds the vectors whose component has that sign, the largest
weights first.  Only terms of the query's own signs can raise a score, and a term's
bound is the query's weight times the first weight of its list.

For each query and shard, terms are sorted by bound.  The heads of the strongest
lists give a first threshold, the k-th best of their scores.  The last terms, whose
bounds together stay below it, are non-essential: only vectors in the lists of
essential terms are scored, and terms are probed in turn while a vector's partial
score plus the bounds still to come reaches the threshold.  Shards are merged by a
ranking per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
PROBE = 16
MAX_TASKS = 20_000
HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, w): every component as floor(scale * x); vectors that are null or hold a null, NaN or infinity are left out."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(wide, lambda x: F.floor(x * scale).cast("long")).alias("w"))


def pack(rows: DataFrame, key: str, n: int, gather=F.collect_list) -> DataFrame:
    """Gather rows into ``n`` evenly filled packs (key, rows), each about the size of a shard."""
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    return rows.groupBy(spread.alias(key)).agg(gather(F.struct("vec_id", "w")).alias("rows"))


def _matrix(rows: pa.Scalar, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their weights; shorter vectors are filled up with zeros."""
    packed = rows.values
    ids = packed.field("vec_id").to_numpy()
    lists = packed.field("w")
    lengths = lists.value_lengths().to_numpy()
    flat = lists.flatten().to_numpy().astype(np.float64)
    out = np.zeros((len(ids), max(width, int(lengths.max(initial=0)))))
    owner = np.repeat(np.arange(len(ids)), lengths)
    out[owner, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


class Shard:
    """Posting lists of some vectors, and their weights by dimension for probing."""

    def __init__(self, weights: np.ndarray):
        self.columns = np.ascontiguousarray(weights.T)
        order = np.argsort(-self.columns, axis=1, kind="stable").astype(np.int32)
        above, below = (self.columns > 0).sum(axis=1), (self.columns < 0).sum(axis=1)
        self.rising = [rows[:n] for rows, n in zip(order, above)]
        self.falling = [rows[::-1][:n] for rows, n in zip(order, below)]
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def postings(self, term: int, weight: float) -> np.ndarray:
        """Vectors whose component has the sign of the query's ``weight``, the largest first."""
        return self.rising[term] if weight > 0 else self.falling[term]

    def search(self, query: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the k best (ties to earlier rows); the rows in ``own`` take no part."""
        bounds = np.maximum(np.maximum(query * self.low, query * self.high), 0)
        terms = np.argsort(-bounds, kind="stable")
        terms = terms[query[terms] != 0]
        rest = np.r_[np.cumsum(bounds[terms][::-1])[::-1], 0]
        heads = [self.postings(t, query[t])[:4 * k] for t in terms[:PROBE]]
        start = np.setdiff1d(np.concatenate(heads), own) if heads else own[:0]
        threshold = np.sort(query @ self.columns[:, start])[-k] if len(start) >= k else -np.inf

        listed = np.ones(self.columns.shape[1], bool)
        if threshold > 0:  # otherwise vectors without any posting of the query could be among the best
            listed[:] = False
            for term in terms[:np.count_nonzero(rest >= threshold)]:
                listed[self.postings(term, query[term])] = True
        listed[own] = False
        rows = np.flatnonzero(listed)
        partial = np.zeros(len(rows))
        for at in range(0, len(terms), PROBE):
            step = terms[at:at + PROBE]
            partial += query[step] @ self.columns[step].take(rows, axis=1)
            alive = partial + rest[at + len(step)] >= threshold
            rows, partial = rows[alive], partial[alive]
        best = np.lexsort((rows, -partial))[:k]
        return rows[best], partial[best]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products over all other rows.

    Ties go to the smaller vec_id.  A query is a row of the same kind as the
    vectors; its own vec_id is never its result.  Vectors that are null or hold a null
    or non-finite component take no part on either side.  Vectors of unequal length are
    compared over their common components.  Scores are exact up to 2**53.  A query that
    occurs several times is answered once; of repeated vectors each row is a result of its
    own.  Queries and vectors are packed into blocks and shards; each block meets each shard
    once, in any task, and only k rows per query leave a shard.
    """
    asked, held = quantise(queries, scale), quantise(vectors, scale)
    n_shards = max(1, -(-held.count() // SHARD_ROWS))
    n_blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    n_tasks = min(n_shards * n_blocks, MAX_TASKS)
    meeting = ["shard", "block"]
    shards = (pack(held, "shard", n_shards).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
              .repartition(n_tasks, *meeting))
    blocks = (pack(asked, "block", n_blocks, F.collect_set).withColumnRenamed("rows", "asked")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))).repartition(n_tasks, *meeting))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, weights = _matrix(batch.column(0)[i])
                query_ids, queries_ = _matrix(batch.column(1)[i], weights.shape[1])
                weights = np.pad(weights, ((0, 0), (0, queries_.shape[1] - weights.shape[1])))
                shard, out = Shard(weights), []
                for query_id, query in zip(query_ids, queries_):
                    own = np.arange(np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right"))
                    rows, scores = shard.search(query, own, k)
                    out.append((np.full(len(rows), query_id), ids[rows], scores.astype(np.int64)))
                columns = [np.concatenate(c) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    hits = shards.join(blocks, meeting).select("rows", "asked").mapInArrow(run, HIT_SCHEMA)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
