"""What ratings depend on: how generous a user is, how well liked an item is, and an item's features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.config import BROADCAST_KEY_ROWS
from tastegrid.functions.features import N_SLOTS
from tastegrid.operators.joins import small_side

# An effect counts as if this many further ratings of average height had been given.
PRIOR_RATINGS = 5


def _effects(errors: DataFrame, key: str, name: str, prior: int) -> DataFrame:
    """(key, name): mean error per key, drawn towards 0 where ratings are few."""
    return errors.groupBy(key).agg((F.sum("error") / (F.count("error") + prior)).alias(name))


def predict_stars(learn: DataFrame, targets: DataFrame, checkpoint, prior: int = PRIOR_RATINGS) -> DataFrame:
    """``targets`` (user_id, business_id, ...) with ``predicted`` stars from 1 to 5, learnt from ``learn`` alone.

    The prediction is the mean rating plus the item's effect plus the user's effect, where
    the user's is what the item's leaves unexplained.  An unknown user or item adds
    nothing; without any rating to learn from, the middle of the scale is predicted.
    """
    mean = learn.agg(F.avg("stars")).first()[0]
    mean = 3.0 if mean is None else float(mean)
    errors = learn.select("user_id", "business_id", (F.col("stars") - mean).alias("error"))
    items = small_side(checkpoint(_effects(errors, "business_id", "item_effect", prior)), BROADCAST_KEY_ROWS)
    left = errors.join(items, "business_id").withColumn("error", F.col("error") - F.col("item_effect"))
    users = _effects(left, "user_id", "user_effect", prior)
    known = targets.join(items, "business_id", "left").join(users, "user_id", "left")
    stars = F.lit(mean) + F.coalesce("item_effect", F.lit(0.0)) + F.coalesce("user_effect", F.lit(0.0))
    return known.select(*[known[c] for c in targets.columns],
                        F.least(F.greatest(stars, F.lit(1.0)), F.lit(5.0)).alias("predicted"))


def feature_star_effects(ratings: DataFrame, vectors: DataFrame) -> DataFrame:
    """(slot, ratings, effect, base): how many stars each feature goes with, by ridge regression.

    ``base`` and the effects minimise the squared errors of base + the effects of a rated item's
    features, plus the squared effects.  A feature that no rated item has gets 0; without ratings
    there are no rows.

    Ratings are first summed for each item.  Tasks then add up the products of features, all of them
    integers, so the result doesn't depend on how rows are spread; the driver solves one equation for each slot.
    """
    width = N_SLOTS + 1
    rated = ratings.groupBy("business_id").agg(F.count("stars").alias("n"), F.sum("stars").cast("long").alias("stars"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width + 1), np.int64)
        for batch in batches:
            features = np.ones((batch.num_rows, width), np.int64)
            features[:, 1:] = batch.column(2).flatten().to_numpy().reshape(-1, N_SLOTS)
            n, stars = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            products += features.T @ np.c_[features * n[:, None], stars]
        yield pa.RecordBatch.from_arrays([pa.array([products.ravel()])], names=["products"])

    parts = rated.join(vectors, "business_id").select("n", "stars", "vector").mapInArrow(run, "products array<long>")
    sums = parts.select(F.posexplode("products").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    products = np.zeros(width * (width + 1))
    products[[r.at for r in sums]] = [r.value for r in sums]
    products = products.reshape(width, width + 1)
    rows = []
    if products[0, 0]:
        effects = np.linalg.solve(products[:, :-1] + np.diag([0] + [1] * N_SLOTS), products[:, -1])
        rows = [(slot, int(products[0, slot + 1]), float(effects[slot + 1]), float(effects[0])) for slot in range(N_SLOTS)]
    return ratings.sparkSession.createDataFrame(rows, "slot int, ratings long, effect double, base double")
