"""Remove long word sequences that an earlier document already has, by recompression.

Words become symbols.  In each round a run of one symbol becomes a new symbol named by
the symbol and the run's length; then every symbol falls on the left or the right
side by its name, and each left symbol followed by a right one becomes a new symbol
named by the pair.  Names are hashes of what they stand for, so all documents agree on
them without exchanging tables.

Whether symbols merge depends only on their near neighbours.  A symbol whose
neighbourhood lies inside a window therefore occurs inside every copy of that window,
and the smallest such name is a meeting point that all copies share.  Windows travel
to their meeting point in pieces, where equal ones find their first document.  Names
found very often in the corpus are chosen only if a window has no other, so a common
line does not draw all documents to one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.arrays import TextSlice, mix, split_words, text_slices, window_hashes
from tastegrid.llm.repeats import SPAN_SCHEMA, common_names, covered, cut_documents, meet_by_key, spans_batch

WINDOW = 50
ROUNDS = 3
SLICE_BYTES = 4 << 20
_COMMON = np.uint64(1 << 63)
REPORT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def compress(names: np.ndarray, offsets: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds: names, and the word range [low, high) on which each symbol depends.

    At a text's edge the missing neighbour counts as one word outside the text.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    low, high = np.arange(len(names)), np.arange(1, len(names) + 1)
    for number in range(rounds):
        for merge in (_name_runs, _name_pairs):
            if not len(names):
                break
            first, new = merge(names, text, np.uint64(number))
            last = np.r_[first[1:], len(names)] - 1
            before, after = first - 1, last + 1
            outside = (before < 0) | (text[before] != text[first])
            low_new = np.where(outside, offsets[text[first]] - 1, low[before])
            after = np.minimum(after, len(names) - 1)
            outside = (last + 1 == len(names)) | (text[after] != text[first])
            high = np.where(outside, offsets[text[first] + 1] + 1, high[after])
            names, low, text = new, low_new, text[first]
    return names, low, high


def _name_runs(names: np.ndarray, text: np.ndarray, number: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])])
    size = np.diff(np.r_[first, len(names)]).astype(np.uint64)
    return first, np.where(size > 1, mix(names[first] * np.uint64(3) + size), names[first])


def _name_pairs(names: np.ndarray, text: np.ndarray, number: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    right = (mix(names + number) & np.uint64(1)).astype(bool)
    joined = np.r_[~right[:-1] & right[1:] & (text[1:] == text[:-1]), False]
    first = np.flatnonzero(~np.r_[False, joined[:-1]])
    follower = names[np.minimum(first + 1, len(names) - 1)]
    return first, np.where(joined[first], mix(names[first] * np.uint64(5) + mix(follower)), names[first])


def smallest_in_ranges(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The minimum of values[begin:end] for every range, from minima of power-of-two blocks; ranges are not empty."""
    size = end - begin
    level = np.frexp(size.astype(np.float64))[1] - 1
    out = np.empty(len(begin), values.dtype)
    block = values
    for power in range(int(level.max(initial=0)) + 1):
        own = level == power
        out[own] = np.minimum(block[begin[own]], block[end[own] - (1 << power)])
        block = np.minimum(block[:-(1 << power)], block[1 << power:]) if len(block) > 1 << power else block
    return out


def _symbol_names(part: TextSlice) -> np.ndarray:
    words = split_words(part)
    return compress(words.hashes, words.offsets)[0]


def _pieces(part: TextSlice, doc_ids: np.ndarray, common: np.ndarray) -> Iterator[tuple]:
    """(meeting point, doc_id, first window, number of windows, settled, offset, window hashes) of a slice's pieces.

    Windows that a smaller doc_id of the same slice has as well are settled here and
    returned as found spans; only the others travel.
    """
    words = split_words(part)
    starts_of, counts = words.offsets[:-1], np.diff(words.offsets)
    n_windows = np.maximum(counts - WINDOW + 1, 0)
    if not n_windows.any():
        return
    text = np.repeat(np.arange(len(counts)), n_windows)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    begin = starts_of[text] + place
    hashes = window_hashes(words.hashes, WINDOW)[begin]
    doc = doc_ids[text]
    later = after_first_document(hashes, doc)

    names, low, high = compress(words.hashes, words.offsets)
    rank = mix(names) & ~_COMMON
    if len(common):
        rank |= np.where(np.isin(names, common), _COMMON, np.uint64(0))
    a, b = np.searchsorted(low, begin, "left"), np.searchsorted(high, begin + WINDOW, "right")
    key = hashes.copy()
    some = a < b
    key[some] = smallest_in_ranges(rank, a[some], b[some])

    joint = np.r_[False, (text[1:] == text[:-1]) & (key[1:] == key[:-1]) & (later[1:] == later[:-1])]
    first = np.flatnonzero(~joint)
    end = np.r_[first[1:], len(text)]
    key = np.where(later, mix(doc.view(np.uint64)), key)  # settled pieces have nobody to meet
    yield key[first].view(np.int64), doc[first], place[first], end - first, later[first], first, hashes


def after_first_document(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """True where a smaller doc_id has the same hash."""
    order = np.lexsort((doc, hashes))
    sorted_hashes = hashes[order]
    new = np.r_[True, sorted_hashes[1:] != sorted_hashes[:-1]]
    leader = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.empty(len(order), bool)
    later[order] = doc[order] != leader
    return later


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, first, last) runs of window starts whose words also start in a document with a smaller doc_id."""
    common = common_names(docs, _symbol_names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(1), SLICE_BYTES):
                for key, doc, place, size, later, first, hashes in _pieces(part, ids[part.first:part.last], common):
                    raw = hashes.tobytes()
                    packed = [None if done else raw[8 * f:8 * (f + n)] for f, n, done in zip(first, size, later)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key), pa.array(doc), pa.array(place), pa.array(size), pa.array(packed, pa.binary())],
                        names=["key", "doc_id", "place", "size", "windows"])

    pieces = docs.mapInArrow(send, "key long, doc_id long, place long, size long, windows binary")

    def handle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, doc, place, size = (table.column(i).to_numpy() for i in range(4))
        packed = table.column(4)
        sent = packed.is_valid().to_numpy()
        found = ~sent
        yield spans_batch(doc[found], place[found], place[found] + size[found])
        shared = np.isin(key, key[1:][key[1:] == key[:-1]]) & sent
        if not shared.any():
            return
        hashes = np.frombuffer(b"".join(packed.filter(pa.array(shared)).to_pylist()), np.uint64)
        row = np.repeat(np.flatnonzero(shared), size[shared])
        at = place[row] + np.arange(len(row)) - np.repeat(np.cumsum(size[shared]) - size[shared], size[shared])
        later = after_first_document(mix(hashes + mix(key[row].view(np.uint64))), doc[row])
        joint = np.r_[False, (row[1:] == row[:-1]) & (later[1:] == later[:-1])]
        begin = np.flatnonzero(~joint)
        end = np.r_[begin[1:], len(row)]
        keep = later[begin]
        yield spans_batch(doc[row[begin[keep]]], at[begin[keep]], at[end[keep] - 1] + 1)

    return meet_by_key(pieces, handle, SPAN_SCHEMA)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every document.

    A word is removed when a window of 50 consecutive words covers it whose sequence
    also starts in a document with a smaller doc_id; windows are judged on the input.
    ``kept_sha256`` is the hash of the remaining words joined by one space.  Null and
    empty texts have no words.  Rows that repeat a doc_id are judged alike and stay
    separate rows; rows without a doc_id are left out; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, spans = batch.column(0), batch.column(2)
        for part in text_slices(batch.column(1)):
            words = split_words(part)
            sizes = np.diff(words.offsets)
            removed, digests = [], []
            raw = part.data.tobytes()
            for row, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
                kept = [raw[s:e] for s, e in zip(words.starts[a:b].tolist(), words.ends[a:b].tolist())]
                own = spans[part.first + row].as_py()
                if own:
                    gone = covered([(s["first"], s["last"]) for s in own], WINDOW, b - a)
                    kept = [w for w, g in zip(kept, gone.tolist()) if not g]
                removed.append(int(b - a) - len(kept))
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [ids.slice(part.first, part.last - part.first), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return cut_documents(docs, repeated_windows(docs), cut, REPORT_SCHEMA)
