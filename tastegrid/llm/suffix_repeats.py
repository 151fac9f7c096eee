"""Remove byte strings that occur earlier in the corpus, by a hash-compared suffix sort.

A text is split at anchors: every 100-byte window is anchored at its lowest-ranked
24-byte string, so copies of a window have the same anchor at the same place.  A first
pass compares the anchor strings alone, as hashes.  Only around those that occur more
than once does text travel: the consecutive windows of one anchor go together as one
piece and meet the pieces with the same anchor string.

There the suffixes that begin at the anchors are sorted.  Prefix polynomial hashes give
the hash of any substring at once, so a binary search finds how far two suffixes agree,
and a merge sort needs only such comparisons.  Suffixes that agree long enough stand
next to each other; with equal bytes to the left of the anchor they hold the same
window, and all but the earliest are repeats.  What is found equal is compared byte by
byte at the end, so a hash collision cannot remove anything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.arrays import TextSlice, mix, text_slices
from tastegrid.llm.repeats import (SPAN_SCHEMA, common_names, covered, cut_documents, meet_by_key,
                                     repeated_keys, runs, spans_batch)

WINDOW = 100
ANCHOR = 24
PLACE_BITS = 31
SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_CODES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64)
PIECE_SCHEMA = "key long, doc_id long, place long, size int, anchor int, text binary"
REPORT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


class Pieces(NamedTuple):
    """Texts around anchors: anchor string, document, first window's place, windows, anchor's offset, and the bytes."""

    key: np.ndarray
    doc: np.ndarray
    place: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    text: list[bytes]

    def take(self, rows: np.ndarray) -> Pieces:
        return Pieces(*(column[rows] for column in self[:5]), [self.text[i] for i in rows.tolist()])


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = np.ones((2, n), np.uint64)
    both[0, 1:], both[1, 1:] = _BASE, _INVERSE
    return tuple(np.cumprod(both, axis=1))


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which any substring's hash follows."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(20, len(data).bit_length()))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:len(data)], out=self.total[1:])

    def of(self, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.total[begin + length] - self.total[begin]) * self.down[begin]


def anchors(part: TextSlice, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, its anchor's place, anchor string's rank) for every window that lies inside one text."""
    lengths = np.diff(part.offsets)
    n_windows = np.maximum(lengths - WINDOW + 1, 0)
    if not n_windows.any():
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    hashes = PrefixHashes(part.data)
    rank = mix(hashes.of(np.arange(len(part.data) - ANCHOR + 1), ANCHOR)) >> np.uint64(1)
    if len(common):
        rank[np.isin(rank, common)] |= np.uint64(1 << 63)
    places = np.uint64((1 << PLACE_BITS) - 1)
    packed = (rank & ~places) | np.arange(len(rank), dtype=np.uint64)
    lowest, size, want = packed, 1, WINDOW - ANCHOR + 1
    while size < want:
        step = min(size, want - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    window = np.repeat(part.offsets[:-1] - np.cumsum(n_windows) + n_windows, n_windows) + np.arange(n_windows.sum())
    place = (lowest[window] & places).astype(np.int64)
    return window, place, rank[place]


def _anchor_names(part: TextSlice) -> np.ndarray:
    _, place, rank = anchors(part, np.zeros(0, np.uint64))
    return rank[np.r_[True, place[1:] != place[:-1]]] if len(place) else rank


def _piece_bounds(window: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where in the list of windows the runs of one anchor begin."""
    return np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(window) > 1)][:len(window)])


def cut_pieces(part: TextSlice, doc_ids: np.ndarray, common: np.ndarray,
               wanted: np.ndarray | None = None) -> Pieces | None:
    """The pieces of a slice of texts; with ``wanted``, only those with one of these anchor strings."""
    window, place, rank = anchors(part, common)
    first = _piece_bounds(window, place)
    size = np.diff(np.r_[first, len(window)])
    if wanted is not None:
        chosen = np.isin(rank[first].view(np.int64), wanted)
        first, size = first[chosen], size[chosen]
    if not len(first):
        return None
    begin = window[first]
    text = np.searchsorted(part.offsets, begin, "right") - 1
    raw = part.data.tobytes()
    return Pieces(rank[first].view(np.int64), doc_ids[text], begin - part.offsets[text], size, place[first] - begin,
                  [raw[b:e] for b, e in zip(begin.tolist(), (begin + size + WINDOW - 1).tolist())])


def common_length(hashes: PrefixHashes, x: np.ndarray, y: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many bytes from x and from y on agree, at most ``limit``, by binary search."""
    low, high = np.zeros(len(x), np.int64), limit.astype(np.int64)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(x, middle) == hashes.of(y, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, begin: np.ndarray, end: np.ndarray,
                  group: np.ndarray) -> np.ndarray:
    """Order of the suffixes data[begin:end] inside each group of consecutive rows, by merge sort.

    All merges of one level run together: a row's new place is its own place in its
    run plus the number of rows of the neighbouring run that go before it.
    """
    n = len(begin)
    start = np.r_[0, np.flatnonzero(np.diff(group)) + 1]
    sizes = np.diff(np.r_[start, n])
    base, size = np.repeat(start, sizes), np.repeat(sizes, sizes)
    order = np.arange(n)
    width = 1
    while width < sizes.max(initial=0):
        rows = np.flatnonzero(size > width)
        local = rows - base[rows]
        run = local // width
        other = (run ^ 1) * width
        low = np.minimum(other, size[rows])
        top = np.minimum(other + width, size[rows])
        first, mine = low.copy(), order[rows]
        left = run % 2 == 0
        while True:
            open_ = np.flatnonzero(low < top)
            if not len(open_):
                break
            middle = (low[open_] + top[open_]) // 2
            theirs, own = order[base[rows[open_]] + middle], mine[open_]
            room = np.minimum(end[theirs] - begin[theirs], end[own] - begin[own])
            same = common_length(hashes, begin[theirs], begin[own], room)
            a, b = begin[theirs] + same, begin[own] + same
            a_over, b_over = a == end[theirs], b == end[own]
            differ = ~a_over & ~b_over
            before = np.where(differ, data[np.minimum(a, len(data) - 1)] < data[np.minimum(b, len(data) - 1)],
                              np.where(a_over & b_over, ~left[open_], a_over))
            low[open_] = np.where(before, middle + 1, low[open_])
            top[open_] = np.where(before, top[open_], middle)
        target = base[rows] + np.minimum(run, run ^ 1) * width + (local - run * width) + (low - first)
        order[target] = mine
        width *= 2
    return order


def later_windows(pieces: Pieces) -> np.ndarray:
    """For every window of the pieces, one piece after the other, whether an equal window comes earlier.

    Earlier means a smaller doc_id, or the same one and a smaller place.
    """
    offsets = np.r_[0, np.cumsum(pieces.size)].astype(np.int64)
    later = np.zeros(offsets[-1], bool)
    order = np.argsort(pieces.key, kind="stable")
    same = np.diff(pieces.key[order]) == 0
    rows = order[np.r_[False, same] | np.r_[same, False]]
    if not len(rows):
        return later
    own = pieces.take(rows)
    data = np.frombuffer(b"".join(own.text), np.uint8)
    ends = np.cumsum([len(t) for t in own.text])
    anchor = ends - [len(t) for t in own.text] + own.anchor
    hashes = PrefixHashes(data)
    group = np.r_[0, np.cumsum(np.diff(own.key) != 0)]
    order = sort_suffixes(data, hashes, anchor, ends, group)
    room = np.minimum((ends - anchor)[order[1:]], (ends - anchor)[order[:-1]])
    agree = np.r_[0, common_length(hashes, anchor[order[:-1]], anchor[order[1:]], room)]
    agree[np.r_[True, np.diff(group[order]) != 0]] = 0
    age = np.empty(len(rows), np.int64)
    age[np.lexsort((own.place + own.anchor, own.doc))] = np.arange(len(rows))

    # Windows that begin i bytes before their anchors: same class to the right, same hash to the left.
    nearest, furthest = own.anchor - own.size + 1, own.anchor
    found = [np.zeros((3, 0), np.int64)]
    for i in range(int(max(nearest.min(), 0)), int(furthest.max()) + 1):
        here = (nearest[order] <= i) & (i <= furthest[order])
        if not here.any():
            continue
        rows_i = order[here]
        alike = np.cumsum(agree < WINDOW - i)[here].astype(np.uint64)
        value = mix(alike + mix(hashes.of(anchor[rows_i] - i, i)))
        by = np.lexsort((age[rows_i], value))
        new = np.r_[True, np.diff(value[by]) != 0]
        leader = rows_i[by][np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
        found.append(np.stack([rows_i[by][~new], np.full((~new).sum(), i), leader[~new]]))
    row, i, leader = np.concatenate(found, axis=1)
    anchored = own.place + own.anchor
    other = (own.doc[row] != own.doc[leader]) | (anchored[row] != anchored[leader])  # not the same place in a repeated row
    row, i, leader = row[other], i[other], leader[other]
    if not len(row):
        return later
    by = np.lexsort((-i, row))
    row, i, leader = row[by], i[by], leader[by]
    begin = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(leader) != 0) | (np.diff(i) != -1)][:len(row)])
    last = np.r_[begin[1:], len(row)] - 1
    for r, o, far, near in zip(row[begin].tolist(), leader[begin].tolist(), i[begin].tolist(), i[last].tolist()):
        a, b, length = int(own.anchor[r]) - far, int(own.anchor[o]) - far, far - near + WINDOW
        if own.text[r][a:a + length] != own.text[o][b:b + length]:
            return _later_by_bytes(pieces)
    later[offsets[rows[row]] + own.anchor[row] - i] = True
    return later


def _later_by_bytes(pieces: Pieces) -> np.ndarray:
    """The same answer from the bytes alone, for the rare batch in which two hashes collide."""
    first: dict[bytes, tuple[int, int]] = {}
    entries = []
    for doc, place, size, text in zip(pieces.doc.tolist(), pieces.place.tolist(), pieces.size.tolist(), pieces.text):
        for at in range(size):
            entry, window = (doc, place + at), text[at:at + WINDOW]
            entries.append((entry, window))
            first[window] = min(entry, first.get(window, entry))
    return np.array([first[window] != place for place, window in entries], bool)


def _spans(pieces: Pieces, later: np.ndarray) -> pa.RecordBatch:
    """Runs of repeated windows inside each piece."""
    row = np.repeat(np.arange(len(pieces.size)), pieces.size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(pieces.size) - pieces.size, pieces.size) + pieces.place[row]
    fresh = np.r_[True, np.diff(row) != 0][:len(row)]
    begin = np.flatnonzero(later & (fresh | ~np.r_[False, later[:-1]]))
    end = np.flatnonzero(later & (np.r_[fresh[1:], True] | ~np.r_[later[1:], False]))
    return spans_batch(pieces.doc[row[begin]], at[begin], at[end] + 1)


def shared_anchors(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(doc_id, keys): each document's anchor strings that anchor another piece too, there or elsewhere."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(1), SLICE_BYTES):
                window, place, rank = anchors(part, common)
                first = _piece_bounds(window, place)
                text = part.first + np.searchsorted(part.offsets, window[first], "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(rank[first].view(np.int64)), pa.array(ids[text])],
                                                 names=["key", "doc_id"])

    named = docs.mapInArrow(name, "key long, doc_id long")
    repeated = named.repartition("key").sortWithinPartitions("key").mapInArrow(repeated_keys, "key long, doc_id long")
    return repeated.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, first, last) runs of byte places whose 100 bytes also start earlier in the corpus.

    Windows repeated inside a slice of texts are settled there; a piece travels on only
    while some of its windows may be the first of their kind.
    """
    common = common_names(docs, _anchor_names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(1), SLICE_BYTES):
                wanted = batch.column(2).slice(part.first, part.last - part.first).flatten().to_numpy()
                pieces = cut_pieces(part, ids[part.first:part.last], common, wanted)
                if pieces is None:
                    continue
                later = later_windows(pieces)
                settled = np.logical_and.reduceat(later, np.cumsum(pieces.size) - pieces.size)
                going = pieces.take(np.flatnonzero(~settled))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(going.key), pa.array(going.doc), pa.array(going.place), pa.array(going.size, pa.int32()),
                     pa.array(going.anchor, pa.int32()), pa.array(going.text, pa.binary())],
                    names=["key", "doc_id", "place", "size", "anchor", "text"])
                found = _spans(pieces, later & np.repeat(settled, pieces.size))
                n = found.num_rows
                doc, first, last = (column.to_numpy() for column in found.columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(doc.view(np.uint64)).view(np.int64)), found.column(0), found.column(1),
                     pa.array(last - first, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                    names=["key", "doc_id", "place", "size", "anchor", "text"])

    def handle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        found = table.filter(pc.is_null(table["text"]))
        doc, place, size = (found.column(i).to_numpy() for i in (1, 2, 3))
        yield spans_batch(doc, place, place + size)
        table = table.filter(pc.is_valid(table["text"]))
        if table.num_rows:
            pieces = Pieces(*(table.column(i).to_numpy().astype(np.int64) for i in range(5)), table.column(5).to_pylist())
            yield _spans(pieces, later_windows(pieces))

    chosen = docs.join(shared_anchors(docs, common), "doc_id").select("doc_id", "text", "keys")
    return meet_by_key(chosen.mapInArrow(send, PIECE_SCHEMA), handle, SPAN_SCHEMA)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every document.

    Texts are their UTF-8 bytes.  A byte is removed when a 100-byte string covers it that
    also starts earlier: in a smaller doc_id or before it in the same document.  Strings
    may overlap, never cross documents, and are judged on the input.  ``n_spans`` counts
    maximal removed runs; ``kept_sha256`` is the hash of the remaining bytes.  A null text
    counts as empty.  Rows that repeat a doc_id count as one document: what all of them have at one
    place is no repeat, so every copy keeps it.  Rows without a doc_id are left out; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        spans = batch.column(2)
        rows = []
        for part in text_slices(batch.column(1)):
            for row in range(part.last - part.first):
                data = part.data[part.offsets[row]:part.offsets[row + 1]]
                own = spans[part.first + row].as_py()
                gone = covered([(s["first"], s["last"]) for s in own or ()], WINDOW, len(data)) if own else None
                kept = data if gone is None else data[~gone]
                rows.append((len(data), len(data) - len(kept), 0 if gone is None else len(runs(gone)[0]),
                             hashlib.sha256(kept.tobytes()).hexdigest()))
        columns = list(zip(*rows)) if rows else [()] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return cut_documents(docs, repeated_windows(docs), cut, REPORT_SCHEMA)
