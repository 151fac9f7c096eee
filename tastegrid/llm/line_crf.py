"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  Its evidence is the shape of its characters and
words, that of the lines before and after it, and the labels next to it.  The
forward-backward recursions give each line's probability of being bad; their
average, weighted by line length, is the document's share of bad text, which a
logistic curve turns into the score.

Only documents are labelled, so training begins with every line of a bad document
marked bad and then, in rounds, marks as good those lines of bad documents that the
field itself finds good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.arrays import TextSlice, Words, keep_texts, mix, split_words, text_slices

SAMPLE_ROWS = 6000
ROUNDS = 3
STEPS = 120
NEWLINE = 10
#: Characters by kind: lower case, upper case, digits, sentence marks, exclamation, brackets and quotes, bars, other marks.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?-'", "!", "()[]{}\"<>", "|",
           "#$%&*+/=@\\^_`~"]
N_SHAPES = len(CLASSES) + 7


def line_shapes(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word in it, its length in bytes, and each text's offsets into the lines."""
    words = split_words(part)
    n_texts = len(part.offsets) - 1
    if not len(words.starts):
        return np.zeros((0, N_SHAPES)), np.zeros(0), np.zeros(n_texts + 1, np.int64)
    breaks = np.union1d(np.flatnonzero(part.data == NEWLINE) + 1, part.offsets)
    line_of = np.searchsorted(breaks, words.starts, "right")
    first = np.flatnonzero(np.r_[True, line_of[1:] != line_of[:-1]])
    n_words = np.diff(np.r_[first, len(line_of)])
    begins, lasts = words.starts[first], words.ends[first + n_words - 1]
    length = (lasts - begins).astype(np.float64)

    kind = np.full(256, len(CLASSES), np.uint8)
    for number, characters in enumerate(CLASSES):
        kind[[ord(c) for c in characters]] = number
    kinds = kind[part.data]
    columns = []
    edges = np.stack([begins, lasts], axis=1).ravel()
    for number in range(len(CLASSES)):
        running = np.r_[0, np.cumsum(kinds == number)]
        columns.append(np.diff(running[edges])[::2] / length)
    columns.append((_line_sums(words.hashes[1:] == words.hashes[:-1], first, n_words)) / n_words)
    columns.append(_repeats(words, first, n_words))
    columns += [np.minimum(length / n_words, 40) / 10, np.log1p(length) / 5, np.log1p(n_words) / 4]
    text_of = np.searchsorted(words.offsets, first, "right") - 1
    columns.append(_repeated_lines(words, first, text_of))
    columns.append(_line_sums(np.diff(words.ends - words.starts) == 0, first, n_words) / n_words)
    return np.stack(columns, axis=1), length, np.searchsorted(first, words.offsets)


def _line_sums(flags: np.ndarray, first: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Flags between neighbouring words, counted inside each line."""
    running = np.r_[0, np.cumsum(flags)]
    return running[first + n_words - 1] - running[first]


def _repeats(words: Words, first: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Share of a line's words that occur earlier in the same line."""
    line = np.repeat(np.arange(len(first)), n_words)
    keys = mix(words.hashes + line.astype(np.uint64))
    _, where = np.unique(keys, return_index=True)
    new = np.bincount(line[where], minlength=len(first))
    return 1 - new / n_words


def _repeated_lines(words: Words, first: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """1 for lines that occur more than once in their text."""
    place = np.arange(len(words.hashes)) - np.repeat(first, np.diff(np.r_[first, len(words.hashes)]))
    keys = mix(np.add.reduceat(mix(words.hashes + place.astype(np.uint64)), first) + text_of.astype(np.uint64))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (counts[which] > 1).astype(np.float64)


class Chains:
    """Texts as chains of lines, stored position by position so that all texts advance together."""

    def __init__(self, shapes: np.ndarray, lengths: np.ndarray, offsets: np.ndarray):
        sizes = np.diff(offsets)
        self.texts = np.argsort(-sizes, kind="stable")
        self.texts = self.texts[sizes[self.texts] > 0]
        ordered = sizes[self.texts]
        longest = int(ordered[0]) if len(ordered) else 0
        self.active = len(ordered) - np.searchsorted(ordered[::-1], np.arange(longest), "right")
        self.begin = np.r_[0, np.cumsum(self.active)].astype(np.int64)
        place = np.arange(self.begin[-1])
        position = np.repeat(np.arange(longest), self.active)
        self.text = self.texts[place - self.begin[position]]
        row = offsets[self.text] + position
        self.lengths = lengths[row]
        before = np.where(position > 0, row - 1, -1)
        after = np.where(position + 1 < sizes[self.text], row + 1, -1)
        padded = np.vstack([shapes, np.zeros((1, N_SHAPES))])
        self.evidence = np.hstack([padded[row], padded[before], padded[after], np.ones((len(row), 1)),
                                   (before < 0)[:, None], (after < 0)[:, None]])

    def marginals(self, weights: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being bad, and the expected number of each label pair."""
        pull = np.clip(self.evidence @ weights, -30, 30) / 2
        own = np.exp(np.stack([-pull, pull], axis=1))
        move = np.exp(steps)
        forward, backward = np.empty_like(own), np.ones_like(own)
        pairs = np.zeros((2, 2))
        for t, n in enumerate(self.active):
            here = slice(self.begin[t], self.begin[t] + n)
            state = own[here] if t == 0 else (forward[self.begin[t - 1]:self.begin[t - 1] + n] @ move) * own[here]
            forward[here] = state / state.sum(axis=1, keepdims=True)
        for t in range(len(self.active) - 1, 0, -1):
            n = self.active[t]
            here, last = slice(self.begin[t], self.begin[t] + n), slice(self.begin[t - 1], self.begin[t - 1] + n)
            coming = own[here] * backward[here]
            back = coming @ move.T
            joint = forward[last][:, :, None] * move * coming[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[last] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def label_pairs(self, labels: np.ndarray) -> np.ndarray:
        counts = np.zeros((2, 2))
        for t in range(1, len(self.active)):
            n = self.active[t]
            a = labels[self.begin[t - 1]:self.begin[t - 1] + n]
            b = labels[self.begin[t]:self.begin[t] + n]
            counts += np.bincount(2 * a + b, minlength=4).reshape(2, 2)
        return counts

    def bad_share(self, bad: np.ndarray, n_texts: int) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities for each text; 0 without lines."""
        total = np.bincount(self.text, self.lengths, n_texts)
        return np.bincount(self.text, self.lengths * bad, n_texts) / np.maximum(total, 1e-9)


@dataclass
class LineCrf:
    """A trained field and the logistic curve from bad share to score."""

    weights: np.ndarray
    steps: np.ndarray
    curve: np.ndarray

    def score(self, shapes: np.ndarray, lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        chains = Chains(shapes, lengths, offsets)
        share = np.zeros(len(offsets) - 1)
        if len(chains.texts):
            share = chains.bad_share(chains.marginals(self.weights, self.steps)[0], len(share))
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * share)))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        scores = [self.score(*line_shapes(part)) for part in text_slices(texts)]
        return np.concatenate(scores) if scores else np.zeros(0)


def _fit_field(chains: Chains, labels: np.ndarray, weights: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Raise the labels' likelihood by Adam steps with a small ridge penalty."""
    observed = chains.label_pairs(labels)
    point = np.r_[weights, steps.ravel()]
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, STEPS + 1):
        bad, pairs = chains.marginals(point[:-4], point[-4:].reshape(2, 2))
        gradient = np.r_[chains.evidence.T @ (bad - labels), (pairs - observed).ravel()] / len(labels) + 1e-4 * point
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        point = point - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return point[:-4], point[-4:].reshape(2, 2)


def _fit_curve(share: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the bad share, by Newton steps with a ridge penalty."""
    x = np.stack([np.ones_like(share), share], axis=1)
    curve = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (good - p) - 0.01 * curve
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LineCrf:
    """Train on (doc_id, text, quality) rows, at most ``sample_rows`` of them, chosen by a hash of doc_id.

    Rows with a null quality or text are left out.  The line features of the sample, not its
    texts, come to the driver.  Without any labelled row every text scores 0.5.
    """
    rows = (labelled.where("quality is not null and text is not null").select("doc_id", "text", "quality")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                shapes, lengths, offsets = line_shapes(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(part.first, part.last - part.first).cast(pa.int64()),
                     pa.array([shapes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
                     pa.array([lengths[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                    names=["quality", "shapes", "lengths"])

    sample = rows.mapInArrow(run, "quality long, shapes binary, lengths binary").collect()
    weights, steps = np.zeros(3 * N_SHAPES + 3), np.zeros((2, 2))
    if not sample:
        return LineCrf(weights, steps, np.zeros(2))
    lengths = [np.frombuffer(r.lengths) for r in sample]
    shapes = np.concatenate([np.frombuffer(r.shapes).reshape(-1, N_SHAPES) for r in sample])
    offsets = np.r_[0, np.cumsum([len(x) for x in lengths])].astype(np.int64)
    good = np.array([r.quality for r in sample])
    chains = Chains(shapes, np.concatenate(lengths), offsets)
    if not len(chains.texts):
        return LineCrf(weights, steps, _fit_curve(np.zeros(len(good)), good))
    in_bad = good[chains.text] == 0
    labels = in_bad.astype(np.int64)
    for number in range(ROUNDS):
        weights, steps = _fit_field(chains, labels, weights, steps)
        bad = chains.marginals(weights, steps)[0]
        if number + 1 < ROUNDS:
            labels = (in_bad & (bad > 0.5)).astype(np.int64)
    return LineCrf(weights, steps, _fit_curve(chains.bad_share(bad, len(good)), good))


def score_documents(docs: DataFrame, model: LineCrf) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row, from its whole text.

    ``score`` is the probability of good quality.  Null, empty and wordless texts have no
    bad text and score accordingly.  ``held_out`` marks the third of the documents whose
    labels are never learnt from.  Repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(model.score_texts(batch.column(1)), pa.float64())],
                names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: LineCrf) -> DataFrame:
    """The rows, with all their columns, whose text scores at least 0.5."""
    return keep_texts(docs, lambda texts: model.score_texts(texts) >= 0.5)


def held_out():
    """One document in three, by the checksum of its id, is kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> LineCrf:
    """Train on at most ``SAMPLE_ROWS`` labelled documents that are not held out."""
    learnt = (labels.select("doc_id", "quality").where(F.col("quality").isNotNull() & ~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    return fit(docs.select("doc_id", "text").join(F.broadcast(learnt), "doc_id"))
