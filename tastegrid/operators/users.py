"""Raw user export: typed records, quarantine and rating histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions import userjson as uj


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Adds ``v`` (VARIANT or null), ``is_obj`` and a typed ``user_id``."""
    v = uj.parse_line("value")
    return (lines.withColumn("v", v)
            .withColumn("is_obj", uj.is_object(F.col("v")))
            .withColumn("user_id", F.when(F.col("is_obj"), uj.string_field(F.col("v"), "user_id"))))


def user_line_fields(lines: DataFrame) -> DataFrame:
    """(user_id, name, average_stars) of every line; a field of the wrong JSON type is null."""
    p = parsed_lines(lines)
    v = F.col("v")
    return p.select("user_id",
                    F.when(F.col("is_obj"), uj.string_field(v, "name")).alias("name"),
                    F.when(F.col("is_obj"), uj.number_field(v, "average_stars")).alias("average_stars"))


def valid_users(lines: DataFrame) -> DataFrame:
    """The parsed lines that hold a user record: a JSON object with a user_id that isn't empty."""
    return parsed_lines(lines).where(F.col("user_id").isNotNull() & (F.length("user_id") > 0))


def load_user_records(lines: DataFrame) -> DataFrame:
    """One typed row per distinct user_id among valid lines.

    Fields are read with fixed JSON types (an explicit schema); repeated
    lines are identical, so any copy is kept.
    """
    v = F.col("v")
    recs = valid_users(lines).select(
        "user_id",
        uj.string_field(v, "name").alias("name"),
        uj.number_field(v, "average_stars").alias("average_stars"),
        uj.string_field(v, "member_since").alias("member_since"),
        uj.long_field(v, "fans").alias("fans"),
        F.coalesce(uj.array_length(v, "friends"), F.lit(0)).cast("int").alias("n_friends"),
        F.coalesce(uj.long_array(v, "elite"), F.array().cast("array<bigint>")).alias("elite"))
    return recs.dropDuplicates(["user_id"])


def invalid_user_lines(lines: DataFrame) -> DataFrame:
    """(value, reason) of every line that cannot become a user record."""
    p = parsed_lines(lines)
    reason = (F.when(~F.col("is_obj"), F.lit("unparseable"))
              .when(F.col("user_id").isNull() | (F.length("user_id") == 0), F.lit("no_user_id")))
    return p.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("value", "reason")


def rating_histogram(records: DataFrame) -> DataFrame:
    """(bucket, n): users per whole-star bucket of their numeric average rating."""
    rated = records.where(F.col("average_stars").isNotNull())
    return (rated.groupBy(F.floor("average_stars").cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))
