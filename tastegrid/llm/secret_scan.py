"""Find secrets in text: known shapes, and strings that pass tests of randomness.

Known shapes are password and token assignments, access key ids and long
hexadecimal strings.  Beyond them, every other long run of key characters is
tested.  Its encoding (digits, hexadecimal, base 32, 36 or 64) is inferred from
its characters, and three tests ask whether it could be random in that encoding:
a chi-squared test of how evenly the characters occur, a runs test of how they
alternate around the middle of the alphabet, and their serial correlation.

Short strings pass such tests easily, even when they are ordinary words.  So a
candidate also needs evidence against "ordinary text of this length": the chance
that text, whose letters are uneven, looks at least this even.  The
Benjamini-Hochberg rule over a document's candidates bounds the share of false
finds.  Each text is judged by itself, so the scan is one pass without a shuffle.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = re.compile("password|passwd|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SECRET_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"

ALPHABETS = ("0123456789", "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
# How uneven ordinary text is in each alphabet: size x sum of squared shares - 1.
TEXT_UNEVENNESS = {10: 1.0, 16: 1.5, 32: 1.2, 36: 1.6, 64: 3.0}
RANDOM_LEVEL = 0.001
FALSE_DISCOVERY_RATE = 0.01


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def known_shapes(text: str) -> list[Span]:
    """Matches of each known shape, leftmost and without overlap within a shape."""
    spans = []
    if ASSIGN_WORDS.search(text):
        spans += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return spans + [Span(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def chi_squared_tail(x: float, df: float) -> float:
    """Upper tail by the Wilson-Hilferty cube-root approximation."""
    return normal_tail(((x / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df)))


def randomness(token: str) -> tuple[float, float]:
    """(lowest p-value of the three tests for random characters, p-value for ordinary text).

    Letters that url-safe base 64 writes differently count as their standard forms; padding is ignored.
    """
    body = token.rstrip("=").replace("-", "+").replace("_", "/").replace("=", "")
    alphabet = next((a for a in ALPHABETS if set(body) <= set(a)), None)
    n = len(body)
    if not alphabet or n < 16:
        return 0.0, 1.0
    size = len(alphabet)
    code = {c: i for i, c in enumerate(alphabet)}
    values = [code[c] for c in body]
    expected = n / size
    uneven = sum(c * c for c in Counter(values).values()) / expected - n
    even = chi_squared_tail(max(uneven, 1e-9), size - 1)

    high = [v * 2 >= size for v in values]
    ups = sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    if ups in (0, n):
        alternate = 0.5 ** (n - 1)
    else:
        mean = 2 * ups * (n - ups) / n + 1
        spread = (mean - 1) * (mean - 2) / (n - 1)
        alternate = 2 * normal_tail(abs(runs - mean) / math.sqrt(max(spread, 1e-9)))

    mean = sum(values) / n
    power = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / power if power else 1.0
    related = 2 * normal_tail(abs(serial + 1 / n) * math.sqrt(n))

    # In ordinary text the statistic is noncentral chi-squared, its excess growing with the length.
    excess = n * TEXT_UNEVENNESS[size]
    mean, variance = size - 1 + excess, 2 * (size - 1 + 2 * excess)
    return min(even, alternate, related), 1 - normal_tail((uneven - mean) / math.sqrt(variance))


def random_strings(text: str, known: list[Span]) -> list[Span]:
    """Further strings that look random, with the false discovery rate held over the text's candidates."""
    tested = []
    for m in CANDIDATE.finditer(text):
        if any(s.start < m.end() and m.start() < s.end for s in known):
            continue
        random, ordinary = randomness(m[0])
        tested.append((ordinary if random >= RANDOM_LEVEL / 3 else 1.0, Span(m.start(), 3, m.end())))
    tested.sort()
    passed = max((i for i, (p, _) in enumerate(tested, 1) if p <= FALSE_DISCOVERY_RATE * i / len(tested)), default=0)
    return [span for _, span in tested[:passed]]


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """(known shapes, all spans), each in order of start and then kind."""
    known = sorted(known_shapes(text))
    return known, sorted(known + random_strings(text, known))


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per document the number of finds of each kind and their spans.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, joined by
    commas; ``base_sha256`` is the hash of such a list of the known shapes alone.
    A null or empty text has no finds.  Repeated rows give repeated results; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                known, spans = find_secrets(text.as_py() or "")
                kinds = Counter(s.kind for s in spans)
                digest = hashlib.sha256(",".join(map(str, known)).encode()).hexdigest()
                rows.append((kinds[0], kinds[1], kinds[2], digest, ",".join(map(str, spans)), kinds[3]))
            columns = list(zip(*rows)) if rows else [()] * 6
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    return docs.select("doc_id", "text").mapInArrow(run, SECRET_SCHEMA)
