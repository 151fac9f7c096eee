"""Named catalog tables stored as Parquet, as checkpoints between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, name: str, path: str, replace: bool = False) -> None:
    """Save ``df`` in the new folder ``path`` and name it ``name``; a taken name is an error unless ``replace``.

    Replacing moves the name to the new folder and leaves the old files where they
    are.  A table whose files belong to the catalog is never replaced, since
    dropping it would delete them.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        if not replace:
            raise ValueError(f"table {name} exists already")
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} is managed by the catalog and is not replaced")
        df.write.format("parquet").mode("errorifexists").save(path)
        spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path, source="parquet")
    else:
        df.write.format("parquet").mode("errorifexists").option("path", path).saveAsTable(name)


def reload_by_sql(spark: SparkSession, name: str) -> DataFrame:
    """Read a saved table back with ``FROM name SELECT *``."""
    return spark.sql(f"FROM {name} SELECT *")
