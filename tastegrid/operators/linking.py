"""Groups of rows that are linked, and listings of the same restaurant under different ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.nearby import great_circle, with_bin, with_near_bins


def components(links: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    Each round every node takes the smallest label among itself and its
    neighbours, and then that label's own label, so a chain of n nodes needs about
    log n rounds.  A node with very many neighbours is one partially aggregated
    minimum, not a group in one task.  ``cut`` saves a table and ends its lineage.
    """
    both = cut(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = cut(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        offered = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("offer"))
        lowered = labels.join(offered, labels.node == offered.a, "left").select(
            "node", "component", F.least("component", "offer").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("further"))
        after = cut(lowered.join(jump, "low", "left").select(
            "node", F.least("low", "further").alias("component"),
            (F.least("low", "further") < F.col("component")).alias("changed")))
        labels = after.select("node", "component")
        if after.where("changed").isEmpty():
            return labels


def plain_name(name: str) -> Column:
    """A name in lower case, trimmed, with each stretch of white space as one space."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def telling_pairs(name: str) -> Column:
    """Letter pairs of which two names share one whenever they differ by at most a fifth.

    A name of n letters has n + 1 pairs, its ends included, and one edit changes two of them.  Names
    that are alike therefore share all but 2 n / 4 pairs, and so one of the first 2 n / 4 + 1 in any
    order that all names agree on.  A repeated pair carries its number.
    """
    padded = F.concat(F.lit("\u0002"), F.col(name), F.lit("\u0003"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda i: F.substring(padded, i, F.lit(2)))
    numbered = F.transform(pairs, lambda p, i: F.xxhash64(p, F.size(F.filter(F.slice(pairs, F.lit(1), i + 1), lambda q: q == p))))
    return F.slice(F.array_sort(numbered), F.lit(1), 2 * F.floor(F.length(name) / 4).cast("int") + 1)


def link_listings(listings: DataFrame, cut: Callable[[DataFrame], DataFrame], radius: float = 100.0,
                  part: int = 5) -> DataFrame:
    """(business_id, restaurant_id, listings) of every listing that another one seems to repeat.

    Two of ``listings`` (business_id, name, latitude, longitude) match when they lie at most
    ``radius`` metres apart and their names differ by at most one edit in ``part`` (five or more)
    letters of the longer one.  Matches chain; ``restaurant_id`` is the smallest id of the group.

    Only listings in neighbouring bins that share a telling letter pair are compared.  Those with the
    same name and place count as one until the end, so a chain whose branches all carry one
    default location doesn't meet itself.
    """
    at = ["name", "latitude", "longitude"]
    rows = cut(listings.select("business_id", plain_name("name").alias("name"), "latitude", "longitude"))
    places = cut(with_bin(rows, radius).groupBy(*at, "bin").agg(F.min("business_id").alias("first"))
                 .withColumn("pairs", telling_pairs("name")))
    left = places.select("first", *at, "bin", F.explode("pairs").alias("pair"))
    right = with_near_bins(places.drop("bin"), radius).select(
        F.col("first").alias("other"), F.col("name").alias("name_b"), F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"), "bin", F.explode("pairs").alias("pair"))
    close = (left.join(right, ["bin", "pair"]).where("first < other")
             .where(great_circle("latitude", "longitude", "lat_b", "lon_b") <= radius)
             .where(F.levenshtein("name", "name_b") * part <= F.greatest(F.length("name"), F.length("name_b"))))
    found = components(close.select(F.col("first").alias("a"), F.col("other").alias("b")).distinct(), cut)
    named = places.join(found, places["first"] == found.node, "left").select(*at, F.coalesce("component", "first").alias("restaurant_id"))
    members = cut(rows.join(named, at).select("business_id", "restaurant_id"))
    sizes = members.groupBy("restaurant_id").agg(F.count("*").alias("listings")).where("listings > 1")
    return members.join(sizes, "restaurant_id").select("business_id", "restaurant_id", "listings")
