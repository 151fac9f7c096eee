"""Blocked scoring of every user against every item.

Users are hashed into ``U`` buckets and items into ``B`` blocks; each user
row is copied once per item block and each item row once per user bucket,
so task (u, b) sees users/U users and items/B items.  A task multiplies its
two small matrices with NumPy (Arrow batches in and out) and keeps, per
user, the k best items of its block.  It hands on its result portion by
portion, so its memory doesn't grow with the length of the lists.  A final window over at most k * B rows
per user ranks the block winners.  No side is ever gathered on the driver or
into one task, and the result is exact for any U and B.

Integer ranking keys keep ties exact: with integer slot sums s, like count n,
item vector v and cell post count c the key is divisor * (s . v) - n * c,
and ties fall back to ascending business_id.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.config import ITEMS_PER_BLOCK, ROWS_PER_BLOCK, USERS_PER_BLOCK

# The block functions run in Python workers.  Shipping this module by value
# lets them run on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Variant:
    """One ranking of the same dot products.

    ``divisor`` 0 means key = s . v; otherwise key = divisor * (s . v) - n * c
    with c the item's ``count_index``-th post count.
    """

    label: int
    divisor: int = 0
    count_index: int | None = None


TOPK_SCHEMA = "variant int, user_id string, business_id string, key long, n long, rank int"
PAIRS_SCHEMA = "user_id string, business_id string, dot double, n long"
# Scores that a task holds at a time.
SCORES_AT_ONCE = 1_000_000
# Scores that a task ranks at a time: few enough to stay in a core's cache.
SCORES_IN_CACHE = 1 << 17


def _matrix(values, width: int, dtype) -> np.ndarray:
    """Stack array cells into a dense matrix, zero-padding or truncating to ``width``.

    Null arrays and null elements (NaN after the Arrow transfer) count as 0.
    """
    if len(values) and all(v is not None and len(v) == width for v in values):
        try:
            out = np.stack(values).astype(np.float64)
            out[np.isnan(out)] = 0
            return out.astype(dtype)
        except (TypeError, ValueError):
            pass
    out = np.zeros((len(values), width), dtype=np.float64)
    for i, v in enumerate(values):
        if v is None:
            continue
        arr = np.asarray([np.nan if x is None else x for x in v], dtype=np.float64)
        m = min(width, arr.shape[0])
        out[i, :m] = arr[:m]
    out[np.isnan(out)] = 0
    return out.astype(dtype)


def _sorted_items(items: pd.DataFrame) -> pd.DataFrame:
    # Python string order is code point order, which is UTF-8 byte order.
    return items.sort_values("business_id", kind="stable").reset_index(drop=True)


def _score_blocks(users_rep: DataFrame, items_rep: DataFrame, score: Callable, schema: str) -> DataFrame:
    """Rows that ``score(users, items)`` yields for every pair of a user bucket and an item block."""
    def fn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        users, items = [], []
        for frame in frames:
            users.append(frame[frame["is_user"]])
            items.append(frame[~frame["is_user"]])
        users, items = pd.concat(users, ignore_index=True), pd.concat(items, ignore_index=True)
        if len(users) and len(items):
            yield from score(users, items)

    both = users_rep.withColumn("is_user", F.lit(True)).unionByName(
        items_rep.withColumn("is_user", F.lit(False)), allowMissingColumns=True)
    return both.groupBy("ub", "ib").applyInPandas(fn, schema)


def _topk_block_fn(k: int, variants: tuple[Variant, ...], width: int, with_counts: bool, n_counts: int):
    def fn(users: pd.DataFrame, items: pd.DataFrame) -> Iterator[pd.DataFrame]:
        items = _sorted_items(items)
        ids = items["business_id"].to_numpy(dtype=object)
        ni = len(ids)
        V = _matrix(items["vector"].to_numpy(), width, np.int64)
        C = _matrix(items["counts"].to_numpy(), n_counts, np.int64) if with_counts else None
        S = _matrix(users["sums"].to_numpy(), width, np.int64)
        n = users["n"].to_numpy(dtype=np.int64)
        uids = users["user_id"].to_numpy(dtype=object)
        kk = min(k, ni)
        tiebreak = ni - 1 - np.arange(ni, dtype=np.int64)
        max_div = max([v.divisor for v in variants] + [1])
        largest = int(np.abs(S).sum(axis=1).max(initial=0)) * max(1, int(np.abs(V).max(initial=1)))
        bound = max_div * largest + int(n.max(initial=0)) * (int(np.abs(C).max(initial=0)) if C is not None else 0)
        composite_ok = (bound + 1) * ni < 2 ** 62
        chunk, few = max(1, SCORES_AT_ONCE // ni), max(1, SCORES_IN_CACHE // ni)
        # Float products go through BLAS and stay exact: every partial sum is an integer that the type can hold.
        exact = np.float32 if largest < 2 ** 24 else np.float64
        Vf, Sf = V.astype(exact).T, S.astype(exact)

        def best(dots: np.ndarray, likes: np.ndarray, var: Variant) -> tuple[np.ndarray, np.ndarray]:
            """Keys and positions of each user's ``kk`` best items, best first."""
            key = dots.astype(np.int64)
            if var.divisor:
                key *= var.divisor
                if C is not None and var.count_index is not None:
                    key -= likes[:, None] * C[:, var.count_index]
            if not composite_ok:
                at = np.stack([np.lexsort((-tiebreak, -row))[:kk] for row in key])
                return np.take_along_axis(key, at, axis=1), at
            # One number holds key and position, so ranking needs no second array.
            key *= ni
            key += tiebreak
            key.partition(ni - kk, axis=1)
            top = np.sort(key[:, ni - kk:], axis=1)[:, ::-1]
            return top // ni, ni - 1 - top % ni

        for start in range(0, len(uids), chunk):
            stop = min(len(uids), start + chunk)
            D = Sf[start:stop] @ Vf
            for var in variants:
                parts = [best(D[i:i + few], n[start + i:min(stop, start + i + few)], var) for i in range(0, len(D), few)]
                keys, idx = (np.concatenate(x) for x in zip(*parts))
                rows = stop - start
                yield pd.DataFrame({
                    "variant": np.full(rows * kk, var.label, dtype=np.int32),
                    "user_id": np.repeat(uids[start:stop], kk),
                    "business_id": ids[idx.ravel()],
                    "key": keys.ravel(),
                    "n": np.repeat(n[start:stop], kk),
                    "rank": np.tile(np.arange(1, kk + 1, dtype=np.int32), rows),
                })

    return fn


def _pairs_block_fn(width: int, vector_col: str):
    def fn(users: pd.DataFrame, items: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids = items["business_id"].to_numpy(dtype=object)
        V = _matrix(items["vector"].to_numpy(), width, np.float64)
        W = _matrix(users[vector_col].to_numpy(), width, np.float64)
        n = users["n"].to_numpy(dtype=np.int64)
        uids = users["user_id"].to_numpy(dtype=object)
        ni = len(ids)
        chunk = max(1, SCORES_AT_ONCE // ni)
        for start in range(0, len(uids), chunk):
            some = slice(start, start + chunk)
            D = W[some] @ V.T
            yield pd.DataFrame({"user_id": np.repeat(uids[some], ni), "business_id": np.tile(ids, len(D)),
                                "dot": D.ravel(), "n": np.repeat(n[some], ni)})

    return fn


def _blocks(users: DataFrame, items: DataFrame, n_users: int | None, n_items: int | None,
            users_per_block: int, items_per_block: int, rows_per_user: int | None = None):
    """Copy users to item blocks and items to user buckets.

    A bucket holds no more users than keep its result under ``ROWS_PER_BLOCK``.  There are
    only as many buckets as give each core two pairs of a bucket and a block, because every
    bucket costs a copy of all items.
    """
    n_users = users.count() if n_users is None else n_users
    n_items = items.count() if n_items is None else n_items
    i_blocks = max(1, math.ceil(n_items / items_per_block))
    share = math.ceil(n_users * i_blocks / (2 * users.sparkSession.sparkContext.defaultParallelism))
    users_per_block = max(1, min(users_per_block, ROWS_PER_BLOCK // max(1, rows_per_user or min(n_items, items_per_block)), max(16, share)))
    u_buckets = max(1, math.ceil(n_users / users_per_block))
    users_rep = (users
                 .withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(u_buckets)).cast("int"))
                 .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(i_blocks - 1)))))
    items_rep = (items
                 .withColumn("ib", F.pmod(F.xxhash64("business_id"), F.lit(i_blocks)).cast("int"))
                 .withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(u_buckets - 1)))))
    return users_rep, items_rep, u_buckets, i_blocks


def top_k_items(users: DataFrame, items: DataFrame, k: int, variants: list[Variant] | tuple[Variant, ...],
                width: int, n_counts: int = 0, n_users: int | None = None, n_items: int | None = None,
                users_per_block: int = USERS_PER_BLOCK, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Per variant and user, the k best items by integer key, ranked 1..k.

    ``users``: (user_id, sums array<bigint>, n bigint).
    ``items``: (business_id, vector array<int>[, counts array<bigint>]).
    Returns (variant, user_id, business_id, key, n, rank).
    """
    variants = tuple(variants)
    with_counts = n_counts > 0
    item_cols = ["business_id", "vector"] + (["counts"] if with_counts else [])
    users_rep, items_rep, _, i_blocks = _blocks(users.select("user_id", "sums", "n"), items.select(*item_cols),
                                                n_users, n_items, users_per_block, items_per_block,
                                                k * len(variants))
    fn = _topk_block_fn(k, variants, width, with_counts, n_counts)
    scored = _score_blocks(users_rep, items_rep, fn, TOPK_SCHEMA)
    if i_blocks == 1:
        return scored
    w = Window.partitionBy("variant", "user_id").orderBy(F.col("key").desc(), F.col("business_id").asc())
    ranked = scored.drop("rank").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def all_pair_dots(users: DataFrame, items: DataFrame, vector_col: str, width: int,
                  n_users: int | None = None, n_items: int | None = None,
                  users_per_block: int = USERS_PER_BLOCK, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """(user_id, business_id, dot, n) for every user and item.

    ``users``: (user_id, <vector_col> array<number>, n bigint); ragged or
    null-holding arrays count as zero-padded.
    """
    users_rep, items_rep, _, _ = _blocks(users.select("user_id", vector_col, "n"),
                                         items.select("business_id", "vector"),
                                         n_users, n_items, users_per_block, items_per_block)
    fn = _pairs_block_fn(width, vector_col)
    return _score_blocks(users_rep, items_rep, fn, PAIRS_SCHEMA)
