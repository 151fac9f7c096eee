"""NumPy views of Arrow text columns: words, word hashes and shingles without per-word Python.

Words are maximal runs of bytes other than space and the control characters 9 to
13.  Hashes are 64-bit; a text is handled as its UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class TextSlice(NamedTuple):
    """Some consecutive rows' texts: their bytes and where each text begins (one more offset than rows)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice: byte bounds, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


class NumberedWords(NamedTuple):
    """Words of a slice: a number for each, equal for equal words only; where each text's words begin; the words."""

    numbers: np.ndarray
    offsets: np.ndarray
    words: pa.Array

    def join(self, keep: np.ndarray) -> pa.Array:
        """Each text's words where ``keep`` is true, joined by one space."""
        ends = np.r_[0, np.cumsum(keep)][self.offsets]
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), self.words.filter(pa.array(keep)))
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of rows of about ``max_bytes``; a null counts as an empty text.

    Arrays derived from a slice take many times its bytes, so slices bound a
    task's memory; a single longer text forms a slice of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, n)
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _word_bounds(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word never runs from one text into the next."""
    data, inner = part.data, part.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    word = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=word[1:-1])
    begins, ends = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
    split = inner[word[inner] & word[inner + 1]]  # two texts that touch without a space
    begins[split] = True
    ends[split] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words themselves; nothing but white space stands between them."""
    bounds = np.r_[0, np.cumsum(ends - starts)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[~SPACE[data]])])


def word_numbers(part: TextSlice) -> NumberedWords:
    """Number the different words of a slice by comparing the words themselves."""
    starts, ends = _word_bounds(part)
    words = _words(part.data, starts, ends)
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    return NumberedWords(numbers, np.searchsorted(starts, part.offsets), words)


def split_words(part: TextSlice, fold_case: bool = False) -> Words:
    """Find and hash the words of a slice; ``fold_case`` lower-cases A to Z first.

    Each different word is hashed once, by a cryptographic hash, so no pattern of letters makes two words collide.
    """
    starts, ends = _word_bounds(part)
    coded = _words(_LOWER[part.data] if fold_case else part.data, starts, ends).dictionary_encode()
    digests = b"".join([hashlib.blake2b(w, digest_size=8).digest() for w in coded.dictionary.cast(pa.large_binary()).to_pylist()])
    hashes = np.frombuffer(digests, np.uint64)[coded.indices.to_numpy()]
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive symbols, by doubling."""
    power, size, done, result = symbols, 1, 0, None
    while True:
        if length & size:
            if result is None:
                result, done = power, size
            else:
                n = max(0, len(symbols) - done - size + 1)
                result, done = mix(result[:n] * _STEP + power[done:done + n]), done + size
        if done == length:
            return result
        n = max(0, len(power) - size)
        power = mix(power[:n] * _STEP + power[size:size + n])
        size *= 2


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and each text's offsets into them.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    counts = np.diff(words.offsets)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.r_[0, np.cumsum(per_text)]
    owner = np.repeat(np.arange(len(counts)), per_text)
    begin = words.offsets[owner] + np.arange(offsets[-1]) - offsets[owner]
    full = window_hashes(words.hashes, size)
    hashes = full[np.minimum(begin, max(0, len(full) - 1))] if len(full) else np.zeros(len(begin), np.uint64)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.offsets[row]:words.offsets[row + 1]]
        hashes[offsets[row]] = window_hashes(own, len(own))[0] + np.uint64(len(own))
    return hashes, offsets


def keep_texts(docs: DataFrame, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, for whose texts ``decide`` gives true; no shuffle."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(decide(batch.column(place)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
