"""Find benchmark items inside documents, exact or slightly changed.

Texts are compared as weighted five-word shingles (A to Z in lower case); a shingle
weighs as often as it occurs.  For an item of n words every n-word window of a
document that can reach the threshold gets a 64-bit SimHash fingerprint.  A
multi-index over fingerprint blocks finds all items of that length within the
Hamming radius: with one block more than the radius, at least one block agrees.  The
exact similarity of window and item then decides.

A window at the threshold shares most of its shingles with the item, so windows with
too few shingles of any item are passed over before fingerprinting; this loses none.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.arrays import keep_texts, mix, split_words, text_slices, window_hashes

SHINGLE = 5
RADIUS = 20
THRESHOLD = 0.8
BLOCK_ITEMS = 50_000
CHUNK = 4096
CHUNK_PAIRS = 1 << 20  # windows times items looked up at once, which bounds a task's memory
LEAK_SCHEMA = "doc_id long, item_id long, similarity double, distance int, first_word long, n_words long"


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes: every bit is the majority of the shingles' bits."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(*shingles.shape, 8), axis=2)
    majority = 2 * bits.sum(axis=1, dtype=np.int32) > shingles.shape[1]
    return np.packbits(majority, axis=1).view(np.uint64)[:, 0]


class BlockIndex:
    """Fingerprints by the value of each of ``RADIUS + 1`` bit blocks."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        cuts = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            shift, mask = np.uint64(low), np.uint64((1 << int(high - low)) - 1)
            keys = (prints >> shift) & mask
            order = np.argsort(keys, kind="stable")
            self.blocks.append((shift, mask, keys[order], order))

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(asked row, indexed row, distance) of every pair within the radius."""
        found = []
        for shift, mask, keys, order in self.blocks:
            key = (asked >> shift) & mask
            low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            row = np.repeat(np.arange(len(asked)), high - low)
            place = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[row]
            found.append(row * len(self.prints) + order[place])
        pairs = np.unique(np.concatenate(found))
        row, item = np.divmod(pairs, len(self.prints))
        distance = np.bitwise_count(asked[row] ^ self.prints[item])
        close = distance <= RADIUS
        return row[close], item[close], distance[close]


class LeakFinder:
    """An index of benchmark items; items of fewer than five words are too short to tell and are left out."""

    def __init__(self, items: list[tuple[int, str]]):
        by_length = defaultdict(list)
        for part in text_slices(pa.array([text for _, text in items], pa.string())):
            words = split_words(part, fold_case=True)
            for (item_id, _), a, b in zip(items[part.first:part.last], words.offsets[:-1], words.offsets[1:]):
                if b - a >= SHINGLE:
                    by_length[int(b - a)].append((item_id, window_hashes(words.hashes[a:b], SHINGLE)))
        self.lengths = {}
        for n, own in sorted(by_length.items()):
            index = BlockIndex(fingerprints(np.stack([s for _, s in own])))
            self.lengths[n] = [i for i, _ in own], [Counter(s.tolist()) for _, s in own], index
        every = [s for own in by_length.values() for _, s in own]
        self.shingles = np.unique(np.concatenate(every)) if every else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.shingles & np.uint64(len(self.maybe) - 1)] = True

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int, int]]:
        """(row, item, similarity, distance, first word, words) of the best window for each text and item."""
        for part in text_slices(texts):
            words = split_words(part, fold_case=True)
            shingles = window_hashes(words.hashes, SHINGLE)
            hits = np.flatnonzero(self.maybe[shingles & np.uint64(len(self.maybe) - 1)])
            hits = hits[np.isin(shingles[hits], self.shingles)]
            if not len(hits):
                continue
            text_of = np.searchsorted(words.offsets, hits, "right") - 1
            inside = hits + SHINGLE <= words.offsets[text_of + 1]
            hits, text_of = hits[inside], text_of[inside]
            best: dict[tuple[int, int], tuple] = {}
            for n, (item_ids, counts, index) in self.lengths.items():
                for row, window, item, distance, size in self._windows(words.offsets, shingles, hits, text_of, n, index):
                    mine, its = Counter(shingles[window:window + size].tolist()), counts[item]
                    both = (mine & its).total()
                    similarity = both / (size + its.total() - both)
                    key = row, item_ids[item]
                    found = similarity, -distance, -(window - words.offsets[row]), size + SHINGLE - 1
                    if similarity >= THRESHOLD and found > best.get(key, (0,)):
                        best[key] = found
            for (row, item_id), (similarity, distance, first, n) in sorted(best.items()):
                yield part.first + row, item_id, similarity, int(-distance), int(-first), int(n)

    @staticmethod
    def _windows(offsets, shingles, hits, text_of, n, index):
        """Windows of n words (or a whole shorter text) with enough known shingles, and items near their fingerprints."""
        full = n - SHINGLE + 1
        slack = int((1 - THRESHOLD) * full + 1e-9)
        start = (hits[:, None] - np.arange(slack + 1)).ravel()
        row = np.repeat(text_of, slack + 1)
        start = np.maximum(np.minimum(start, offsets[row + 1] - n), offsets[row])
        start, unique = np.unique(start, return_index=True)
        row = row[unique]
        sizes = np.minimum(full, offsets[row + 1] - offsets[row] - SHINGLE + 1)
        known = np.searchsorted(hits, start + sizes) - np.searchsorted(hits, start)
        enough = known >= THRESHOLD * full - 1e-9
        start, row, sizes = start[enough], row[enough], sizes[enough]
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            step = max(1, min(CHUNK, CHUNK_PAIRS // len(index.prints)))
            for at in range(0, len(own), step):
                some = own[at:at + step]
                prints = fingerprints(shingles[start[some][:, None] + np.arange(size)])
                for which, item, distance in zip(*index.near(prints)):
                    yield row[some[which]], start[some[which]], item, int(distance), int(size)


def _finders(docs: DataFrame, items: DataFrame):
    """Broadcast indexes of at most about ``BLOCK_ITEMS`` items each; more items mean more passes, not larger indexes."""
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    n_blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for number in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == number)
        yield docs.sparkSession.sparkContext.broadcast(LeakFinder([tuple(r) for r in own.collect()]))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains: the most similar window.

    Null, empty and short texts contain nothing; a document that is itself most of an
    item counts.  Repeated rows give repeated results; other columns are ignored.
    """
    found = None
    for finder in _finders(docs, items):
        def run(batches: Iterator[pa.RecordBatch], finder=finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).cast(pa.int64()).to_pylist()
                rows = [(ids[row], *rest) for row, *rest in finder.value.find(batch.column(1))]
                columns = list(zip(*rows)) if rows else [()] * 6
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["doc_id", "item_id", "similarity", "distance", "first_word", "n_words"])

        part = docs.select("doc_id", "text").mapInArrow(run, LEAK_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose text contains no benchmark item."""
    for finder in _finders(docs, items):
        def clean(texts: pa.Array, finder=finder) -> np.ndarray:
            keep = np.ones(len(texts), bool)
            keep[[row for row, *_ in finder.value.find(texts)]] = False
            return keep

        docs = keep_texts(docs, clean)
    return docs
