"""Shared parts of the two repeat removers: travelling pieces, first occurrences, and cutting texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.arrays import TextSlice, text_slices

COMMON_SHARE = 5000
SPAN_SCHEMA = "doc_id long, first long, last long"


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and end of every run of true values."""
    edges = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def covered(spans: list[tuple[int, int]], length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``length`` that begins inside one of the spans."""
    change = np.zeros(size + 1, np.int64)
    for first, last in spans:
        change[first] += 1
        change[min(last + length - 1, size)] -= 1
    return np.cumsum(change[:-1]) > 0


def common_names(docs: DataFrame, names_of: Callable[[TextSlice], np.ndarray], share: int = COMMON_SHARE) -> np.ndarray:
    """Names that make up more than one in ``share`` of all names in the corpus, so at most ``share`` of them.

    Each slice of texts counts its own names and passes on those that are frequent in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                names, counts = np.unique(names_of(part), return_counts=True)
                often = counts * 4 * share > counts.sum()
                names, counts = names[often].view(np.int64), np.r_[counts[often], counts.sum()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*names.tolist(), None], pa.int64()), pa.array(counts)], names=["name", "n"])

    counted = docs.select("text").mapInArrow(run, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.col("name").isNotNull(), F.desc("n")).limit(share + 1).collect()
    total = next((r.n for r in top if r.name is None), 0)
    return np.sort(np.array([r.name for r in top if r.name is not None and r.n * share > total], np.int64).view(np.uint64))


def spans_batch(doc_ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc_ids, first, last)],
                                      names=["doc_id", "first", "last"])


def repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (key, doc_id) rows sorted by key, those whose key another row has too; holds one row between batches."""
    key, doc, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        key = np.r_[key, batch.column(0).to_numpy()]
        doc = np.r_[doc, batch.column(1).to_numpy()]
        if not len(key):
            continue
        same = key[1:] == key[:-1]
        repeated = np.r_[seen, same] | np.r_[same, False]
        out = repeated[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(key[:-1][out]), pa.array(doc[:-1][out])], names=["key", "doc_id"])
        key, doc, seen = key[-1:], doc[-1:], bool(repeated[-1])
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc)], names=["key", "doc_id"])


def meet_by_key(pieces: DataFrame, handle: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Bring pieces with one key together and hand them on, many whole keys at a time.

    Rows are shuffled and sorted by key and streamed; what is held is a batch and the
    rows of the key that runs over its end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            begin = int(np.searchsorted(keys, keys[-1], "left")) if len(keys) else 0
            if begin or (held and len(keys) and held[-1].column(0)[-1].as_py() != keys[0]):
                yield from handle(pa.Table.from_batches([*held, batch.slice(0, begin)]))
                held = []
            held.append(batch.slice(begin))
        if held:
            yield from handle(pa.Table.from_batches(held))

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def cut_documents(docs: DataFrame, spans: DataFrame, cut: Callable[[pa.Array, list], Iterator[pa.RecordBatch]],
                  schema: str) -> DataFrame:
    """Join every document with its spans and apply ``cut`` to (doc_id, text, spans) batches."""
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cut(batch)

    return docs.join(lists, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(run, schema)
