"""Byte-pair encoding and decoding with a published merge table.

The text is composed (NFC), white space becomes one space, letters become lower
case, and a split pattern cuts it into words.  Each word starts as its byte
symbols in a doubly linked list.  A priority queue holds the rank of every
neighbouring pair that the merge table knows; the best pair is merged, its new
neighbours are queued, and queue entries whose symbols have changed since are
skipped.  Decoding joins the symbols' strings.

Words repeat far more often than they are new, so each Python worker keeps the
encodings of words it has met, up to a fixed size; those not met again for long are
dropped first.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

KEPT_BYTES = 96 << 20
ENTRY_BYTES = 220  # what Python needs for an entry besides its letters
TOKEN_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class BpeTokenizer:
    """Encoder and decoder of one tokenizer file (JSON with vocabulary, merges and split pattern)."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.strings = {i: s for s, i in self.vocab.items()}
        self.suffix: str = model.get("end_of_word_suffix") or ""
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        steps = definition["pre_tokenizer"]["pretokenizers"]
        self.word = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.strings |= {i: s for s, i in self.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                 if self.special else r"(?!)()")
        self.symbols = byte_symbols()
        self.known = _Encodings(self)

    def merge(self, word: str) -> list[str]:
        """Apply the merges to one word, lowest rank first and leftmost among equals."""
        parts = [self.symbols[b] for b in word.encode()]
        parts[-1] += self.suffix
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        rank_of = self.ranks.get
        queue = [(rank, left, *pair) for left, pair in enumerate(zip(parts, parts[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, left, a, b = heapq.heappop(queue)
            right = after[left]
            if right < 0 or parts[left] != a or parts[right] != b:
                continue  # one of the two has been merged since
            joined = a + b
            parts[left], parts[right] = joined, ""
            after[left] = right = after[right]
            if right >= 0:
                before[right] = left
                if (rank := rank_of((joined, parts[right]))) is not None:
                    heapq.heappush(queue, (rank, left, joined, parts[right]))
            if (right := before[left]) >= 0 and (rank := rank_of((parts[right], joined))) is not None:
                heapq.heappush(queue, (rank, right, parts[right], joined))
        return [p for p in parts if p]

    def encode_word(self, word: str) -> str:
        """Token ids as text; symbols outside the vocabulary are dropped."""
        return " ".join([str(self.vocab[p]) for p in self.merge(word) if p in self.vocab])

    def ids_text(self, text: str) -> str:
        """The whole text's ids joined by single spaces."""
        found: list[str] = []
        for piece in self.cut.split(text) if "<" in text else [text]:
            if piece in self.special:
                found.append(str(self.special[piece]))
            else:
                piece = lower(unicodedata.normalize("NFC", piece)).replace("\n", " ")
                found += map(self.known.__getitem__, piece.split(" "))
        return " ".join(filter(None, found))

    def encode(self, text: str) -> np.ndarray:
        return np.fromstring(self.ids_text(text), np.int32, sep=" ")

    def decode(self, ids: Iterable[int]) -> str:
        """Join the symbols' strings with single spaces, as a tokenizer without a decoder does."""
        return " ".join([self.strings[i] for i in ids if i in self.strings])


class _Encodings(dict):
    """Ids of pieces of text between spaces, worked out when first asked for."""

    def __init__(self, tokenizer: BpeTokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.size = 0
        self.older: dict[str, str] = {}

    def __missing__(self, piece: str) -> str:
        found = self.older.get(piece)
        if found is None:
            found = self.encode(piece)
        self.size += ENTRY_BYTES + len(piece) + len(found)
        if self.size > KEPT_BYTES / 2:
            self.older = dict(self)
            self.clear()
            self.size = 0
        self[piece] = found
        return found

    def encode(self, piece: str) -> str:
        words = self.tokenizer.word.findall(piece)
        if words == [piece]:
            return self.tokenizer.encode_word(piece)
        return " ".join(filter(None, map(self.__getitem__, words)))


def lower(text: str) -> str:
    """Lower case letter by letter, so that a final sigma stays an ordinary one."""
    return text.lower() if "Σ" not in text else "σ".join(p.lower() for p in text.split("Σ"))


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> BpeTokenizer:
    return BpeTokenizer(json.loads(definition))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The hashes are those of the decimal ids joined by one space and of the
    decoded text.  A null text counts as empty: no tokens, and the hashes of the
    empty string.  Repeated rows give repeated results; other columns are ignored.
    """
    definition = _read(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = tokenizer.ids_text(text.as_py() or "")
                numbers = list(map(int, ids.split()))
                rows.append((len(numbers), _sha(ids), _sha(tokenizer.decode(numbers))))
            n, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, TOKEN_SCHEMA)


def tokenise(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) of every row, for training; a null text has no tokens."""
    definition = _read(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                ids = [tokenizer.encode(text.as_py() or "") for text in batch.column(1)]
                sizes = np.array([len(i) for i in ids])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)),
                                                 pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(sizes), lists],
                                                 names=["doc_id", "n_tokens", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, token_ids array<int>")


def _read(docs: DataFrame, path: str):
    """Send the tokenizer file, a few megabytes whatever the corpus, to every executor once."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
