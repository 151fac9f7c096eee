"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value is first validated (check digits, number ranges, calendar), then read as a
number in the set of valid values and permuted by a keyed Feistel network over
that set.  The permutation is one to one, so equal values get equal pseudonyms in
every document and different values stay different, while the layout (spaces,
brackets, separators, letter case) is kept.  Without the key the original cannot
be worked out.

Replaced: payment card numbers (Luhn check digit, 13 to 19 digits, plain or in
groups), North American telephone numbers, US social security numbers, IPv4
addresses, calendar dates from 1900 to 2099 and the local part of e-mail addresses.

Numbers that stand side by side can be read in several ways.  Values in their usual
layout are found first, from left to right; what remains is searched for cards in
other groups of digits, the longest first.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
N_DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# First and last letter of further alphabets that e-mail names are written in, and a sign for each.
OTHER_ALPHABETS = {"я": "ая", "Я": "АЯ", "é": "øÿ", "è": "àö", "É": "ØÞ", "È": "ÀÖ", "ω": "αω", "Ω": "ΣΩ", "字": "一鿿", "가": "가힣", "あ": "ぁゖ"}
ALPHABETS = {"a": LOWER, "A": UPPER, "0": DIGITS} | {
    sign: "".join(map(chr, range(ord(first), ord(last) + 1))) for sign, (first, last) in OTHER_ALPHABETS.items()}

NUMBERS = re.compile(r"""
    (?<![\w.])(?:
      (?P<date>\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}|\d\d-\d\d-\d{4})(?:(?=T\d)|(?![\w/-]|\.\d))
    | (?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?!\w|\.\d)
    | (?: (?P<ssn>\d{3}-\d\d-\d{4})
        | (?P<phone>\+1\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4})
        | (?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13})
      )(?!\w|-[^\W\d])
    )""", re.VERBOSE | re.ASCII)
GROUPED_CARD = re.compile(r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w|-[^\W\d])", re.ASCII)
EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]+(?=@(?:[\w-]+\.)+[^\W\d_]{2,})")
TEXT_COLUMNS = "n_cards long, n_phones long, n_ids long, n_addresses long, n_dates long, n_emails long"
_KINDS = ("card", "phone", "ssn", "ip", "date", "email")


class Feistel:
    """A keyed permutation of the numbers 0 to size - 1 for any size."""

    def __init__(self, key: bytes):
        self.key = key
        self.permute = lru_cache(maxsize=100_000)(self._permute)

    def _round(self, kind: str, size: int, number: int, value: int) -> int:
        text = f"{kind}:{size}:{number}:{value}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=16).digest(), "big")

    def _permute(self, kind: str, size: int, value: int) -> int:
        """Two unequal halves take turns adding a keyed function of the other, modulo their own size.

        The grid of the halves may exceed ``size`` a little; a result outside is
        permuted again until it falls inside, which keeps the map one to one.
        """
        if size < 2:
            return value
        left_size = max(2, int(size ** 0.5))
        right_size = -(-size // left_size)
        while True:
            left, right = divmod(value, right_size)
            for number in range(0, ROUNDS, 2):
                left = (left + self._round(kind, size, number, right)) % left_size
                right = (right + self._round(kind, size, number + 1, left)) % right_size
            value = left * right_size + right
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits."""
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def relay(layout: str, digits: str) -> str:
    """Put new digits where the layout has digits."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in layout)


class Pseudonyms:
    def __init__(self, key: str):
        if not key:
            raise ValueError("a secret key is required")
        self.feistel = Feistel(hashlib.sha256(key.encode()).digest())

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        n = len(digits) - 1
        new = f"{self.feistel.permute('card', 10 ** n, int(digits[:-1])):0{n}d}"
        return relay(text, new + luhn_digit(new))

    def phone(self, text: str) -> str | None:
        """Area and exchange codes in use begin with 2 to 9, in the original and in the pseudonym.

        Other codes count only where +1 or brackets mark a telephone number.  They are
        permuted among themselves, so a number in use has one pseudonym in every layout.
        """
        digits = re.sub(r"\D", "", text)
        area, exchange, line = int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])
        if area >= 200 and exchange >= 200:
            codes = (area - 200) * 800 + exchange - 200
            codes, line = divmod(self.feistel.permute("phone", 800 * 800 * 10_000, codes * 10_000 + line), 10_000)
            area, exchange = codes // 800 + 200, codes % 800 + 200
        elif text[0] == "+" or "(" in text:
            codes = area * 1000 + exchange if area < 200 else 200_000 + (area - 200) * 200 + exchange
            codes, line = divmod(self.feistel.permute("phone", 360_000 * 10_000, codes * 10_000 + line), 10_000)
            area, exchange = divmod(codes, 1000) if codes < 200_000 else (codes // 200 - 800, codes % 200)
        else:
            return None
        return relay(text, f"{digits[:-10]}{area:03d}{exchange:03d}{line:04d}")

    def ssn(self, text: str) -> str | None:
        area, group, serial = map(int, text.split("-"))
        if not (0 < area < 900 and area != 666 and group and serial):
            return None
        place = area - 1 - (area > 666)
        value = self.feistel.permute("ssn", 898 * 99 * 9999, (place * 99 + group - 1) * 9999 + serial - 1)
        place, serial = divmod(value, 9999)
        place, group = divmod(place, 99)
        return f"{place + 1 + (place >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def ip(self, text: str) -> str | None:
        parts = text.split(".")
        if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
            return None
        value = self.feistel.permute("ip", 2 ** 32, int.from_bytes(bytes(map(int, parts)), "big"))
        return ".".join(map(str, value.to_bytes(4, "big")))

    def date(self, text: str) -> str | None:
        """Day-first is tried before month-first where the year comes last."""
        a, b, c = re.split(r"\D", text)
        year_first = len(a) == 4
        for order in [(a, b, c)] if year_first else [(c, b, a), (c, a, b)]:
            try:
                day = datetime.date(*map(int, order)).toordinal() - FIRST_DAY
            except ValueError:
                continue
            if 0 <= day < N_DAYS:
                new = datetime.date.fromordinal(FIRST_DAY + self.feistel.permute("date", N_DAYS, day))
                year, month, day_text = f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"
                digits = year + month + day_text if year_first else (
                    day_text + month + year if order == (c, b, a) else month + day_text + year)
                return relay(text, digits)
        return None

    def email(self, local: str) -> str:
        """Letters and digits of the local part are permuted as one number; other characters stay."""
        signs = [next((sign for sign, s in ALPHABETS.items() if s[0] <= c <= s[-1]), "") for c in local]
        sets = [ALPHABETS.get(sign, "") for sign in signs]
        size, value = 1, 0
        for c, s in zip(local, sets):
            if s:
                size, value = size * len(s), value * len(s) + s.index(c)
        shape = "".join(sign or c for c, sign in zip(local, signs))
        value = self.large("email" + shape, size, value)
        new = []
        for c, s in zip(reversed(local), reversed(sets)):
            if s:
                value, place = divmod(value, len(s))
                c = s[place]
            new.append(c)
        return "".join(reversed(new))

    def large(self, kind: str, size: int, value: int) -> int:
        """Permute within a set too large for floating-point halves as well."""
        if size < 2 ** 50:
            return self.feistel.permute(kind, size, value)
        high = size // 2 ** 40
        left, right = divmod(value, 2 ** 40)
        if left >= high:  # the incomplete last block keeps its place and is permuted within itself
            return high * 2 ** 40 + self.large(kind + "+", size - high * 2 ** 40, right)
        for number in range(4):
            left = (left + self.feistel._round(kind, size, 2 * number, right)) % high
            right = (right + self.feistel._round(kind, size, 2 * number + 1, left)) % 2 ** 40
        return left * 2 ** 40 + right

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with every valid value replaced, and how many of each kind."""
        counts = dict.fromkeys(_KINDS, 0)

        def address(m: re.Match) -> str:
            counts["email"] += 1
            return self.email(m[0])

        if "@" in text:
            text = EMAIL.sub(address, text)
        parts, done, at = [], 0, 0
        while m := NUMBERS.search(text, at):
            new = getattr(self, m.lastgroup)(m[0])
            if new is None:
                at = m.start() + 1
                continue
            counts[m.lastgroup] += 1
            parts += self.grouped_cards(text[done:m.start()], counts), new
            done = at = m.end()
        parts.append(self.grouped_cards(text[done:], counts))
        return "".join(parts), counts

    def grouped_cards(self, text: str, counts: dict[str, int]) -> str:
        """Replace cards in any groups of digits.

        A run of digits that is no card may hold one beside other numbers.  Inside it
        only groups of three or more digits count, or most lists of small numbers
        would hold a "card" by chance.
        """
        parts, done, at, tried = [], 0, 0, 0
        while m := GROUPED_CARD.search(text, at):
            run, new = m[0], None
            if m.start() >= tried:
                new = self.card(run)
            while new is None and sum(c in DIGITS for c in run) >= 13:
                if min(map(len, re.split("[ -]", run))) >= 3:
                    new = self.card(run)
                if new is None:
                    run = run[:max(run.rfind(" "), run.rfind("-"), 0)]
            if new is None:
                at, tried = m.start() + 1, max(tried, m.end())
                continue
            counts["card"] += 1
            parts += text[done:m.start()], new
            done = at = m.start() + len(run)
        return "".join([*parts, text[done:]])


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The documents with their columns as they were, new texts, and counts of what was replaced.

    A column ``n_chars`` keeps its value, since lengths don't change except for
    IPv4 addresses, for which it is recounted.  A null text stays null with counts
    of 0.  Repeated rows stay repeated.  An existing column with the name of a count
    is replaced.
    """
    count_names = [c.split()[0] for c in TEXT_COLUMNS.split(", ")]
    docs = docs.drop(*count_names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", " + TEXT_COLUMNS
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch in batches:
            columns, texts, counts = list(batch.columns), [], []
            for value in columns[place]:
                text = value.as_py()
                new, found = names.replace(text or "")
                texts.append(None if text is None else new)
                counts.append(found)
            columns[place] = pa.array(texts, columns[place].type)
            if "n_chars" in batch.schema.names:
                at = batch.schema.names.index("n_chars")
                old = columns[at].to_pylist()
                columns[at] = pa.array([len(t) if c["ip"] and n is not None else n
                                        for t, c, n in zip(texts, counts, old)], columns[at].type)
            columns += [pa.array([c[k] for c in counts], pa.int64()) for k in _KINDS]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names + count_names)

    return docs.mapInArrow(run, schema)
