"""Find and collapse stretches of a text that repeat one word sequence over and over.

A run is a stretch of words in which every word equals the one a period later, at
least three periods and 24 words long.  Each word of a run so occurs three times or
more inside it, which gives a cheap filter: words that occur less often in a segment
split it, the parts are counted anew, and this goes on until no part changes.  Most
ordinary text is gone by then.

The surviving segments are scanned for lags.  The lag of a place is the distance to
the next place with the same g words.  With g at least the period but less than twice
it, all places of a run have its period as their lag, and no other neighbour has.  So
one pass for each power of two finds the runs of all periods up to it, and places
whose words don't recur leave the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.arrays import text_slices, word_numbers

MIN_WORDS = 24
MIN_PERIODS = 3
# Counting passes over one slice of texts.  What is left unsplit is only slower to scan.
MAX_PASSES = 50
RUNS_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def surviving_segments(numbers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The segment of every word, -1 for words that no run can hold; texts are segments at first."""
    segment = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    result = np.full(len(numbers), -1)
    places, found = np.arange(len(numbers)), 0
    for number in range(MAX_PASSES + 1):
        _, group, counts = np.unique(segment[places] * (numbers.max(initial=0) + 1) + numbers[places],
                                     return_inverse=True, return_counts=True)
        frequent = counts[group] >= MIN_PERIODS
        begin = np.flatnonzero(np.r_[True, np.diff(segment[places]) != 0][:len(places)])
        whole = np.logical_and.reduceat(frequent, begin) if len(begin) else frequent
        settled = np.repeat(whole | (number == MAX_PASSES), np.diff(np.r_[begin, len(places)]))
        result[places[settled]] = segment[places[settled]] + found
        found += len(numbers) + 1

        places = places[frequent & ~settled]
        fresh = np.r_[True, (np.diff(places) > 1) | (np.diff(segment[places]) != 0)][:len(places)]
        part = np.cumsum(fresh) - 1
        segment[places] = part
        places = places[np.bincount(part)[part] >= MIN_WORDS] if len(places) else places
        if not len(places):
            break
    return result


def find_runs(numbers: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run, by start, then period; starts count over all texts.

    ``numbers`` holds the words of all texts, equal numbers for equal words, and
    ``offsets`` where each text's words begin.
    """
    segment = surviving_segments(numbers, offsets)
    places = np.flatnonzero(segment >= 0)
    names = segment[places] * (numbers.max(initial=0) + 1) + numbers[places]
    longest = int(np.unique(segment[places], return_counts=True)[1].max(initial=0))
    found = [np.zeros((3, 0), np.int64)]
    size = 1
    while len(places) and size // 2 < longest // MIN_PERIODS:
        order = np.argsort(names, kind="stable")
        again = np.diff(names[order]) == 0
        lag = np.zeros(len(numbers) + 1, np.int64)
        lag[places[order[:-1][again]]] = np.diff(places[order])[again]
        lag[(2 * lag <= size) | (lag > size)] = 0
        edge = np.flatnonzero(np.diff(lag, prepend=0))
        start, end = edge, np.r_[edge[1:], len(lag)]
        period = lag[start]
        length = end - start - 1 + size + period
        enough = (period > 0) & (length >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
        found.append(np.stack([start, length, period])[:, enough])

        # Places with the same 2g words: both halves recur.
        rank = np.full(len(numbers) + size, -1)
        repeated = np.r_[again, False] | np.r_[False, again]
        rank[places[order[repeated]]] = np.cumsum(~np.r_[False, again])[repeated]
        places = places[(rank[places] >= 0) & (rank[places + size] >= 0)]
        names = rank[places] * (len(numbers) + 1) + rank[places + size]
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def repeated_words(start: np.ndarray, length: np.ndarray, period: np.ndarray, n_words: int) -> np.ndarray:
    """Which words some run holds after its first period."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` lists each run's first word (from 0), length and smallest period in words,
    by start, then period.  ``collapsed`` is the text with one period of each run left,
    its words joined by one space.  A null, empty or blank text has no runs and collapses
    to an empty one.  Repeated rows and rows without a doc_id are handled like all others;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words = word_numbers(part)
                start, length, period = find_runs(words.numbers, words.offsets)
                keep = ~repeated_words(start, length, period, len(words.numbers))
                text = np.searchsorted(words.offsets, start, "right") - 1
                first = np.searchsorted(text, np.arange(len(words.offsets)))
                rows = pa.StructArray.from_arrays(
                    [pa.array(start - words.offsets[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.last - part.first),
                     pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), rows), words.join(keep)],
                    names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RUNS_SCHEMA)


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """The number of runs, the run with the most periods, and hashes of all runs and of the collapsed text.

    Of runs with the same exact number of periods the first one counts, then the one with
    the smaller period.  Without runs its four columns are null.
    """
    best = F.reduce("runs", F.get("runs", F.lit(0)),
                    lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
