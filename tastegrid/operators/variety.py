"""Reorder recommendation lists so that restaurants of one kind don't crowd the top."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.config import BROADCAST_VECTOR_ROWS
from tastegrid.functions.features import N_SLOTS
from tastegrid.operators.joins import small_side

LISTS_PER_STEP = 256
TIE = 1e-9
VARIED_SCHEMA = "user_id string, new_rank int, rank int, business_id string, likeness double"


def slot_bits(vector: str) -> Column:
    """A 0/1 vector as 64-bit numbers, 63 slots in each."""
    def word(first: int) -> Column:
        slots = range(first, min(first + 63, N_SLOTS))
        return sum((F.when(F.get(vector, F.lit(i)) == 1, F.lit(1 << (i - first))).otherwise(F.lit(0)) for i in slots), F.lit(0)).cast("long")

    return F.array(*[word(first) for first in range(0, N_SLOTS, 63)])


def varied_order(match: np.ndarray, bits: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The new order of many lists at once, and each place's likeness to the places before it.

    ``match`` is (lists, places) and ``bits`` (lists, places, words); a list's places from its
    size on are empty.  The next item is the one with the highest match minus its highest
    likeness to any item already placed, the first in the old order among equals.
    """
    rows, width = np.arange(len(match)), match.shape[1]
    order = np.zeros(match.shape, np.int64)
    likeness = np.zeros(match.shape)
    nearest = np.zeros(match.shape)
    left = np.arange(width) < sizes[:, None]
    chosen = np.zeros(len(match), np.int64)
    for place in range(width):
        if place:
            value = np.where(left, match - nearest, -np.inf)
            chosen = (value >= value.max(axis=1, keepdims=True) - TIE).argmax(axis=1)
        order[:, place], likeness[:, place] = chosen, nearest[rows, chosen]
        left[rows, chosen] = False
        last = bits[rows, chosen][:, None]
        either = np.bitwise_count(bits | last).sum(axis=2, dtype=np.int64)
        both = np.bitwise_count(bits & last).sum(axis=2, dtype=np.int64)
        nearest = np.maximum(nearest, np.where(either > 0, both / np.maximum(either, 1), 1.0))
    return order, likeness


def vary_recommendations(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """(user_id, new_rank, rank, business_id, likeness) of every row of ``lists`` (user_id, rank, business_id, score).

    An item's match is its score between the lowest (0) and the highest (1) of its list.  Likeness of
    two restaurants is the number of features that both have over those that either has, 1 if neither
    has any.  ``likeness`` is the highest to the items placed before, null for the first.  A list has at most
    k rows, so it travels as one row, and many lists are reordered together.
    """
    items = small_side(vectors.select("business_id", slot_bits("vector").alias("bits")), BROADCAST_VECTOR_ROWS)
    row = F.struct("rank", "business_id", "score", "bits")
    grouped = lists.join(items, "business_id").groupBy("user_id").agg(F.array_sort(F.collect_list(row)).alias("items"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, LISTS_PER_STEP):
                yield _reorder(whole.slice(at, LISTS_PER_STEP))

    return grouped.mapInArrow(run, VARIED_SCHEMA)


def _reorder(batch: pa.RecordBatch) -> pa.RecordBatch:
    users, items = batch.column(0), batch.column(1)
    sizes = items.value_lengths().to_numpy()
    rank, ids, score, bits = items.flatten().flatten()
    score = score.to_numpy()
    words = bits.flatten().to_numpy().view(np.uint64).reshape(len(score), -1)
    filled = np.arange(sizes.max(initial=0)) < sizes[:, None]
    match, packed = np.zeros(filled.shape), np.zeros((*filled.shape, words.shape[1]), np.uint64)
    begin = np.cumsum(sizes) - sizes
    low, high = np.minimum.reduceat(score, begin), np.maximum.reduceat(score, begin)
    spread = np.where(high > low, high - low, 1.0)
    match[filled] = (score - np.repeat(low, sizes)) / np.repeat(spread, sizes)
    packed[filled] = words
    order, likeness = varied_order(match, packed, sizes)
    row = pa.array((begin[:, None] + order)[filled])
    place = np.broadcast_to(np.arange(1, filled.shape[1] + 1), filled.shape)[filled]
    return pa.RecordBatch.from_arrays(
        [users.take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), pa.array(place, pa.int32()), rank.take(row), ids.take(row),
         pa.array(likeness[filled], mask=place == 1)], names=["user_id", "new_rank", "rank", "business_id", "likeness"])
