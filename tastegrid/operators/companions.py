"""Recommendations from other people's likes: restaurants liked together, and friends' likes."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.config import BROADCAST_KEY_ROWS
from tastegrid.functions import userjson
from tastegrid.operators.joins import small_side
from tastegrid.operators.ordering import ordered_positions
from tastegrid.operators.users import valid_users

# The counting function runs in Python workers, also where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Restaurants are dealt into blocks of about this many likes, up to a number of blocks that
# bounds how often a user's list is copied.
LIKES_PER_TASK = 10_000
MOST_BLOCKS = 64
# Copies of each friend's likes.  All are shuffled, and adaptive execution splits what is still too large.
SALTS = 4


def _companions(lists: pa.ListArray, block: int, blocks: int, k: int) -> pa.Table:
    """The ``k`` best companions of each restaurant of a block, from the lists of all users who like one of them.

    Restaurants are numbers in the order of their ids.  One restaurant at a time is weighed
    against all others, so no pair is ever kept.
    """
    liked = lists.flatten().to_numpy().astype(np.int64)
    sizes = lists.value_lengths().to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    at = np.flatnonzero(liked % blocks == block)
    users = np.searchsorted(ends, at, side="right")
    # Adding in the order of sizes gives a pair the same weight in both directions.
    order = np.lexsort((sizes[users], liked[at]))
    items, users = liked[at][order], users[order]
    starts = np.flatnonzero(np.r_[True, items[1:] != items[:-1]])
    shares, every = 1 / (sizes - 1), np.arange(liked.max() + 1)
    found = []
    for start, end in zip(starts, np.r_[starts[1:], len(items)]):
        item, fans = items[start], users[start:end]
        met = np.concatenate([liked[ends[u] - sizes[u]:ends[u]] for u in fans])
        # Few others are numbered anew, so that a rarely liked restaurant isn't compared with all.
        names, met = (every, met) if len(met) > len(every) // 8 else np.unique(met, return_inverse=True)
        weights, counts = np.bincount(met, np.repeat(shares[fans], sizes[fans])), np.bincount(met)
        weights[np.searchsorted(names, item)] = 0
        least = np.partition(weights, -k)[-k] - 1e-9 if len(weights) > k else 0
        best = np.flatnonzero((weights >= least) & (weights > 0))
        best = best[np.lexsort((best, -np.round(weights[best], 10)))][:k]
        found.append((np.full(len(best), item), np.arange(1, len(best) + 1), names[best], counts[best], weights[best]))
    types = {"item": pa.int32(), "rank": pa.int32(), "other": pa.int32(), "users": pa.int64(), "weight": pa.float64()}
    return pa.table({name: pa.array(np.concatenate(column), type, safe=False) for (name, type), column in zip(types.items(), zip(*found))})


def also_liked(likes: DataFrame, k: int = 10, checkpoint: Callable = lambda df: df.checkpoint()) -> DataFrame:
    """(business_id, rank, other_id, users, weight): the ``k`` restaurants most liked by those who like one.

    A user who likes m restaurants adds 1 / (m - 1) to each pair of them, so each user counts once for
    every restaurant however much they like.  ``users`` counts the users who like both.
    Ties go by ``other_id``; weights are compared to ten decimals.

    Pairs are never shuffled.  Restaurants are dealt into blocks, and a user's list goes once to each
    block that holds one of its restaurants, where the pairs are counted.
    """
    liked = checkpoint(likes.select("user_id", "business_id").distinct())
    places = ordered_positions(liked.select("business_id").distinct(), [], [F.col("business_id").asc()], checkpoint)
    places = checkpoint(places.select("business_id", F.col("position").cast("int").alias("item")))
    blocks = min(MOST_BLOCKS, liked.count() // LIKES_PER_TASK + 1)
    lists = (liked.join(small_side(places, BROADCAST_KEY_ROWS), "business_id")
             .groupBy("user_id").agg(F.collect_list("item").alias("items")).where(F.size("items") > 1))
    block = F.explode(F.array_distinct(F.transform("items", lambda item: item % blocks)))

    def fn(key: tuple, table: pa.Table) -> pa.Table:
        return _companions(pa.concat_arrays(table["items"].chunks), key[0].as_py(), blocks, k)

    best = lists.select("items", block.alias("block")).groupBy("block").applyInArrow(
        fn, "item int, rank int, other int, users long, weight double")
    others = places.select(F.col("business_id").alias("other_id"), F.col("item").alias("other"))
    named = best.join(small_side(places, BROADCAST_KEY_ROWS), "item").join(small_side(others, BROADCAST_KEY_ROWS), "other")
    return named.select("business_id", "rank", "other_id", "users", "weight")


def friendships(lines: DataFrame) -> DataFrame:
    """(user_id, friend_id): distinct friends that the valid user lines name; nobody is their own friend."""
    friends = userjson.array_items(F.col("v"), "friends")
    named = valid_users(lines).select("user_id", F.explode(friends).alias("friend"))
    named = named.select("user_id", userjson.string_value(F.col("friend")).alias("friend_id"))
    return named.where("friend_id <> user_id").distinct()


def liked_by_friends(friends: DataFrame, likes: DataFrame, k: int = 200) -> DataFrame:
    """(user_id, rank, business_id, friends): the ``k`` restaurants that most of a user's friends like.

    Ties go by business_id.  A friend's likes travel as one list, copied to a few salted keys,
    so a person with very many friends doesn't fill one task.

    Votes are shuffled once, by user, and then counted and ranked where they lie.  No user has more
    votes than there are likes.  Counting in a window sorts the votes, which takes less memory here than
    the two hash tables of a ``groupBy``.
    """
    lists = likes.groupBy(F.col("user_id").alias("friend_id")).agg(F.collect_set("business_id").alias("liked"))
    lists = lists.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = friends.withColumn("salt", F.pmod(F.hash("user_id"), F.lit(SALTS)))
    votes = (salted.join(lists, ["friend_id", "salt"]).select("user_id", F.explode("liked").alias("business_id"))
             .repartition("user_id"))
    pair = Window.partitionBy("user_id", "business_id").orderBy("business_id")
    every = pair.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = votes.select("*", F.count("*").over(every).alias("friends"), F.row_number().over(pair).alias("vote")).where("vote = 1")
    best = Window.partitionBy("user_id").orderBy(F.desc("friends"), "business_id")
    return counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "business_id", "friends")
