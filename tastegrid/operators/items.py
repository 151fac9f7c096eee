"""Item features: encoded vectors, attribute domains and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.features import CATEGORICAL_LEVELS, FEATURES, N_SLOTS, attribute, item_vector


def item_vectors(records: DataFrame) -> DataFrame:
    """(business_id, vector array<int>[78]) of business records with ``attributes``."""
    return records.select("business_id", item_vector().alias("vector"))


def flatten_attributes(records: DataFrame) -> DataFrame:
    """The id and every encoded attribute field as its own column, by field name."""
    return records.select("business_id", *[attribute(f.path).alias(f.name) for f in FEATURES])


def _categorical_long(records: DataFrame) -> DataFrame:
    """(business_id, field, value as string) for the eight categorical fields, in one scan."""
    cols = [attribute((name,)).cast("string").alias(name) for name in CATEGORICAL_LEVELS]
    wide = records.select("business_id", *cols)
    return wide.unpivot("business_id", list(CATEGORICAL_LEVELS), "field", "value")


def attribute_domains(records: DataFrame) -> DataFrame:
    """(field, value, n): each distinct value, null included, of the categorical fields."""
    return _categorical_long(records).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


def attribute_value_violations(records: DataFrame) -> DataFrame:
    """(business_id, field, value) for every non-null value outside its field's levels."""
    long = _categorical_long(records)
    allowed = F.create_map(*[x for name, levels in CATEGORICAL_LEVELS.items()
                             for x in (F.lit(name), F.array(*[F.lit(str(lv)) for lv in levels]))])
    known = F.array_contains(F.element_at(allowed, F.col("field")), F.col("value"))
    return long.where(F.col("value").isNotNull() & ~known)


def slot_coverage(vectors: DataFrame) -> DataFrame:
    """(slot, n_set, share) for all 78 slots, computed in one aggregation pass."""
    sums = [F.sum(F.col("vector")[i]).cast("long").alias(f"s{i}") for i in range(N_SLOTS)]
    wide = vectors.agg(F.count(F.lit(1)).alias("items"), *sums)
    stacked = wide.select("items", F.posexplode(F.array(*[F.col(f"s{i}") for i in range(N_SLOTS)])))
    return stacked.select(
        F.col("pos").cast("int").alias("slot"),
        F.coalesce(F.col("col"), F.lit(0)).cast("long").alias("n_set"),
        F.when(F.col("items") > 0, F.coalesce(F.col("col"), F.lit(0)) / F.col("items")).otherwise(F.lit(0.0))
        .cast("double").alias("share"),
    )


def listing_overview(businesses: DataFrame) -> DataFrame:
    """The main fields of every listing, with some of its attributes as columns of their own."""
    attribute = F.col("attributes").getField
    return businesses.select(
        "business_id", "name", "categories", "latitude", "longitude", "stars", "open",
        attribute("Price Range").alias("price_range"), attribute("Wi-Fi").alias("wi_fi"),
        attribute("Ambience").alias("ambience"), attribute("Parking").alias("parking"))
