"""Plain-text layouts: key lists, tuple text and key<TAB>value exports.

Writers format columns with built-in string functions; readers parse with
anchored regular expressions and reject lines that do not fit, never guessing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.features import CATEGORICAL_LEVELS, FEATURES
from tastegrid.operators.ordering import ordered_positions

_ID = r"([^,()\s]+)"
_INT = r"(-?\d+)"

# '(id,cell)'
ID_CELL = rf"^\({_ID},{_INT}\)$"
# '(id,List(v0, v1, ...))'
ID_VECTOR = rf"^\({_ID},List\(((?:-?\d+(?:, -?\d+)*)?)\)\)$"
# '((hour,cell),n)'
HOUR_CELL_COUNT = rf"^\(\({_INT},{_INT}\),{_INT}\)$"

# '[id,latitude,longitude]'; a missing coordinate is written null
_NUMBER = r"(null|-?\d+(?:\.\d+)?(?:E-?\d+)?)"
ID_POINT = rf"^\[([^,\[\]\s]+),{_NUMBER},{_NUMBER}\]$"
# '[id,a1,a2,...]' with one value for every attribute field
ID_ATTRIBUTES = rf"^\[([^,\[\]\s]+)((?:,[^,\[\]]*){{{len(FEATURES)}}})\]$"


def write_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row (fails if ``path`` exists)."""
    lines.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str, name: str = "value") -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", name)


def format_id_cell(df: DataFrame) -> DataFrame:
    return df.select(F.format_string("(%s,%d)", "business_id", "cell").alias("value"))


def format_id_vector(df: DataFrame) -> DataFrame:
    body = F.array_join(F.transform("vector", lambda x: x.cast("string")), ", ")
    return df.select(F.concat(F.lit("("), F.col("business_id"), F.lit(",List("), body, F.lit("))")).alias("value"))


def format_hour_cell_count(df: DataFrame) -> DataFrame:
    return df.select(F.format_string("((%d,%d),%d)", "hour", "cell", "n").alias("value"))


def _match(value: Column, pattern: str) -> Column:
    return value.rlike(pattern)


def parse_id_cell(lines: DataFrame):
    """(parsed (business_id, cell), rejected lines)."""
    ok = _match(F.col("value"), ID_CELL)
    parsed = lines.where(ok).select(F.regexp_extract("value", ID_CELL, 1).alias("business_id"),
                                    F.regexp_extract("value", ID_CELL, 2).cast("int").alias("cell"))
    return parsed, lines.where(~ok)


def parse_id_vector(lines: DataFrame):
    """(parsed (business_id, vector array<int>), rejected lines)."""
    ok = _match(F.col("value"), ID_VECTOR)
    body = F.regexp_extract("value", ID_VECTOR, 2)
    vec = F.when(body == "", F.array().cast("array<int>")).otherwise(
        F.transform(F.split(body, ", "), lambda x: x.cast("int")))
    parsed = lines.where(ok).select(F.regexp_extract("value", ID_VECTOR, 1).alias("business_id"),
                                    vec.alias("vector"))
    return parsed, lines.where(~ok)


def parse_hour_cell_count(lines: DataFrame):
    """(parsed (hour, cell, n), rejected lines)."""
    ok = _match(F.col("value"), HOUR_CELL_COUNT)
    parsed = lines.where(ok).select(
        F.regexp_extract("value", HOUR_CELL_COUNT, 1).cast("int").alias("hour"),
        F.regexp_extract("value", HOUR_CELL_COUNT, 2).cast("int").alias("cell"),
        F.regexp_extract("value", HOUR_CELL_COUNT, 3).cast("long").alias("n"))
    return parsed, lines.where(~ok)


def _bracketed(*values: Column) -> Column:
    written = [F.coalesce(v.cast("string"), F.lit("null")) for v in values]
    return F.concat(F.lit("["), F.concat_ws(",", *written), F.lit("]")).alias("value")


def format_id_point(df: DataFrame) -> DataFrame:
    return df.select(_bracketed(F.col("business_id"), F.col("latitude"), F.col("longitude")))


def format_id_attributes(flat: DataFrame) -> DataFrame:
    """Lines of flattened attributes; the layout holds known levels only, so any other value is written null."""
    values = []
    for f in FEATURES:
        value = F.col(f"`{f.name}`")
        values.append(value if f.levels is None else F.when(value.isin(*CATEGORICAL_LEVELS[f.name]), value))
    return flat.select(_bracketed(F.col("business_id"), *values))


def parse_id_point(lines: DataFrame):
    """(parsed (business_id, latitude, longitude), rejected lines)."""
    ok = _match(F.col("value"), ID_POINT)
    parsed = lines.where(ok).select(
        F.regexp_extract("value", ID_POINT, 1).alias("business_id"),
        *[F.regexp_extract("value", ID_POINT, i).try_cast("double").alias(name)
          for i, name in ((2, "latitude"), (3, "longitude"))])
    return parsed, lines.where(~ok)


def parse_id_attributes(lines: DataFrame):
    """(parsed business_id and one typed column per attribute field, rejected lines)."""
    ok = _match(F.col("value"), ID_ATTRIBUTES)
    split = lines.where(ok).select(F.regexp_extract("value", ID_ATTRIBUTES, 1).alias("business_id"),
                                   F.split(F.regexp_extract("value", ID_ATTRIBUTES, 2), ",", -1).alias("fields"))

    def typed(i: int) -> Column:
        text, levels = F.col("fields")[i + 1], FEATURES[i].levels
        if levels is None:
            return F.when(text == "true", True).when(text == "false", False)
        return text.try_cast("bigint") if isinstance(levels[0], int) else F.when(text != "null", text)

    parsed = split.select("business_id", *[typed(i).alias(f.name) for i, f in enumerate(FEATURES)])
    return parsed, lines.where(~ok)


def write_key_value(df: DataFrame, key: str, value: str | Column, path: str) -> None:
    """Key-sorted 'key<TAB>value' lines, the classic batch output format.

    A range-partitioned global sort keeps the work spread over tasks; part
    files follow key order, so reading them in name order gives sorted lines.
    """
    value = F.col(value) if isinstance(value, str) else value
    lines = df.select(F.col(key).alias("k"), F.concat_ws("\t", F.col(key).cast("string"), value.cast("string"))
                      .alias("value"))
    lines.orderBy("k").select("value").write.mode("errorifexists").text(path)


def read_numbered_lines(spark: SparkSession, path: str, checkpoint) -> DataFrame:
    """(line_no, line) of a written folder in file order: by file name, then by place in the file.

    Lines keep the order in which they stand; nothing is sorted by content, and
    no task reads more than its share of the files.
    """
    place = ["file", "block", "row"]
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    numbered = ordered_positions(lines, [], [F.col(c).asc() for c in place], checkpoint)
    return numbered.select(F.col("position").alias("line_no"), "line")
