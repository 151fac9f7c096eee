"""Explicit schemas and readers for the raw input tables.

Reading with a declared schema keeps scans cheap (no inference pass), lets
Catalyst prune nested attribute fields, and makes a renamed or missing column
an error instead of a silent shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Boolean attributes at the top level of ``attributes``.
BOOLEAN_ATTRIBUTES = [
    "Accepts Credit Cards", "Accepts Insurance", "BYOB", "By Appointment Only",
    "Caters", "Coat Check", "Corkage", "Delivery", "Dogs Allowed", "Drive-Thru",
    "Good For Dancing", "Good For Groups", "Good for Kids", "Happy Hour", "Has TV",
    "Open 24 Hours", "Order at Counter", "Outdoor Seating", "Take-out",
    "Takes Reservations", "Waiter Service", "Wheelchair Accessible",
]

# String-valued attributes with a fixed set of levels (see functions.features).
STRING_ATTRIBUTES = [
    "Ages Allowed", "Alcohol", "Attire", "BYOB/Corkage", "Noise Level", "Smoking", "Wi-Fi",
]

# Nested boolean groups and their leaves, in stored order.
NESTED_ATTRIBUTES = {
    "Ambience": ["casual", "classy", "divey", "hipster", "intimate", "romantic",
                 "touristy", "trendy", "upscale"],
    "Dietary Restrictions": ["dairy-free", "gluten-free", "halal", "kosher", "soy-free",
                             "vegan", "vegetarian"],
    "Good For": ["breakfast", "brunch", "dessert", "dinner", "latenight", "lunch"],
    "Music": ["background_music", "dj", "jukebox", "karaoke", "live", "video"],
    "Parking": ["garage", "lot", "street", "valet", "validated"],
}


def _attributes_type() -> T.StructType:
    fields = {name: T.BooleanType() for name in BOOLEAN_ATTRIBUTES}
    fields.update({name: T.StringType() for name in STRING_ATTRIBUTES})
    fields["Price Range"] = T.LongType()
    for group, leaves in NESTED_ATTRIBUTES.items():
        fields[group] = T.StructType([T.StructField(leaf, T.BooleanType()) for leaf in leaves])
    return T.StructType([T.StructField(name, fields[name]) for name in sorted(fields)])


ATTRIBUTES_TYPE = _attributes_type()

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("open", T.BooleanType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("hours", T.StringType()),
    T.StructField("attributes", ATTRIBUTES_TYPE),
    T.StructField("type", T.StringType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("votes", T.StructType([
        T.StructField("cool", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("useful", T.LongType()),
    ])),
    T.StructField("type", T.StringType()),
])

USER_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

GEO_POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("place_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PROBE_PROFILE_SCHEMA = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "user_lines": USER_LINE_SCHEMA,
    "geo_posts": GEO_POST_SCHEMA,
    "probe_profiles": PROBE_PROFILE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def user_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_lines")


def geo_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_posts")


def probe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probe_profiles")


def json_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines by a declared schema: absent keys give nulls, a line that is no such object is an error."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def import_json(spark: SparkSession, export_dir: str, data_dir: str) -> None:
    """Turn the exports ``businesses.json`` and ``reviews.json`` into the Parquet tables that every job reads.

    An existing table in ``data_dir`` is an error, never overwritten.
    """
    for name in ("businesses", "reviews"):
        json_scan(spark, f"{export_dir.rstrip('/')}/{name}.json", SCHEMAS[name]).write.parquet(table_path(data_dir, name))


def text_scan(spark: SparkSession, path: str, name: str = "value") -> DataFrame:
    """Read text files as one string column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", name)
