"""Format conversations as training windows of a token budget, and read them back.

A window holds whole turns.  Running token totals decide how many turns fit; the
next window starts at the turn that did not.  Each window begins with all system
turns so far, then repeats the latest earlier turns as context, within what the
system turns leave of a smaller budget.  Only an assistant turn's first appearance counts for
the loss: the loss mask covers its text and nothing else.

Template: ``<s>`` opens a window, a system turn is ``<<SYS>>text<</SYS>>``, a user
turn ``[INST]text[/INST]``, an assistant turn ``[OUT]text</s>`` and any other
role ``[ROLE]role[AS]text[/ROLE]``.  A control string inside a text gets a
backslash after its first character (one more if it has some already), which
reading back removes.

Rows are shuffled by conversation and sorted by turn, then streamed, so a task
holds one window and its context at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 2048
CONTEXT_BUDGET = 512
CONTROLS = ("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "[OUT]", "[ROLE]", "[AS]", "[/ROLE]")
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("[OUT]", "</s>")}
_ESCAPE = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS))
_UNESCAPE = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROLS))
_TURN = re.compile(r"<<SYS>>(.*?)<</SYS>>|\[INST\](.*?)\[/INST\]|\[OUT\](.*?)</s>|\[ROLE\](.*?)\[AS\](.*?)\[/ROLE\]",
                   re.DOTALL)
_TOKEN = re.compile(r"\w+|[^\w\s]")
WINDOW_SCHEMA = ("conv_id long, window long, n_repeated long, n_tokens long, text string, "
                 "loss array<struct<start: long, end: long>>")
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long, n_windows long")


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[0][0] + m[0][2:], text)


def format_window(repeated: list[Turn], turns: list[Turn]) -> tuple[str, list[dict[str, int]]]:
    """The window's text and the bounds of the assistant texts that count for the loss."""
    parts, length, loss = ["<s>"], 3, []
    for i, turn in enumerate([*repeated, *turns]):
        opening, closing = MARKS.get(turn.role, (f"[ROLE]{escape(turn.role)}[AS]", "[/ROLE]"))
        body = escape(turn.text)
        if turn.role == "assistant" and i >= len(repeated):
            loss.append({"start": length + len(opening), "end": length + len(opening) + len(body)})
        parts += opening, body, closing
        length += len(opening) + len(body) + len(closing)
    return "".join(parts), loss


def read_window(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted window."""
    turns = []
    for m in _TURN.finditer(text, 3):
        system, user, assistant, role, other = m.groups()
        if role is not None:
            turns.append((unescape(role), unescape(other)))
        else:
            turns.append(next((r, unescape(t)) for r, t in (("system", system), ("user", user),
                                                            ("assistant", assistant)) if t is not None))
    return turns


def cut_windows(turns: Iterator[Turn], budget: int, context_budget: int) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """(repeated turns, new turns) of each window of one conversation.

    Every window repeats the earlier system turns, equal ones once.  Where they and the
    next turn exceed the budget together, that turn still goes in whole, into a window
    with the system turns and nothing else.
    """
    system: dict[Turn, None] = {}
    recent: deque[Turn] = deque()
    repeated: list[Turn] = []
    new: list[Turn] = []
    total = 0
    for turn in turns:
        if new and total + turn.tokens > budget:
            yield repeated, new
            repeated = list(system)
            room = min(context_budget, budget - turn.tokens) - sum(t.tokens for t in system)
            history = []
            for old in reversed(recent):
                if old.tokens > room:
                    break
                history.append(old)
                room -= old.tokens
            repeated += reversed(history)
            new, total = [], sum(t.tokens for t in repeated)
        new.append(turn)
        total += turn.tokens
        if turn.role == "system":
            system[turn] = None
        else:
            recent.append(turn)
            while len(recent) > 1 and sum(t.tokens for t in recent) > context_budget:
                recent.popleft()
    if new:
        yield repeated, new


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in range(0, batch.num_rows, 256):
            yield from batch.slice(part, 256).to_pylist()


def _groups(rows: Iterator[dict], key: str) -> Iterator[tuple[object, Iterator[dict]]]:
    """Consecutive rows with one key, read as they come."""
    from itertools import groupby
    return groupby(rows, key=lambda r: r[key])


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 512) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(conversations: DataFrame, budget: int = BUDGET,
                         context_budget: int = CONTEXT_BUDGET) -> DataFrame:
    """Windows of every conversation, in order: text, loss spans (code points), repeated turns and tokens.

    Turns are ordered by ``turn``; rows that share a turn number by role and text.
    A null text or role counts as an empty string, a repeated row as a further
    turn, and rows with a null ``conv_id`` form one conversation.  A token is a
    word or a single other visible character.  Other columns are ignored.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("n_repeated", pa.int64()),
                        ("n_tokens", pa.int64()), ("text", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def windows(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in _groups(rows, "conv_id"):
            turns = (Turn(r["role"], r["text"], len(_TOKEN.findall(r["text"]))) for r in own)
            for number, (repeated, new) in enumerate(cut_windows(turns, budget, context_budget)):
                text, loss = format_window(repeated, new)
                yield {"conv_id": conv_id, "window": number, "n_repeated": len(repeated),
                       "n_tokens": sum(t.tokens for t in [*repeated, *new]), "text": text, "loss": loss}

    ordered = (conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(lambda batches: _batches(windows(_rows(batches)), schema), WINDOW_SCHEMA)


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: one row per conversation with hashes of its turns and of the loss text.

    Takes the output of ``format_conversations`` as it comes, each conversation's
    windows one after the other in one partition.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("n_windows", pa.int64())])

    def digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in _groups(rows, "conv_id"):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = n_windows = 0
            for window in own:
                text = window["text"]
                for role, said in read_window(text)[window["n_repeated"]:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in window["loss"]:
                    said = unescape(text[span["start"]:span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
                chars += len(text)
                n_windows += 1
            yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                   "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars,
                   "n_windows": n_windows}

    return windows.mapInArrow(lambda batches: _batches(digests(_rows(batches)), schema), DIGEST_SCHEMA)
