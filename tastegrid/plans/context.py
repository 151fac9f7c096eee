"""Shared intermediate tables of one data folder, built lazily and reused.

Every job starts from the same raw tables and derives the same study-area
tables (area keys, item vectors, likes, user sums, post counts).  This class
defines each of them once as a DataFrame, so a job touches only what it needs
and Catalyst prunes the rest.  ``cut`` checkpoints a table to the shared
folder when a job reads it more than once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import config
from tastegrid.functions.geo import grid_cell
from tastegrid.operators import activity, area, items, likes, profiles
from tastegrid.session import dataset_dir, shared_dir
from tastegrid.sources import raw
from tastegrid.sources.store import TableStore


class RecommenderData:
    def __init__(self, spark: SparkSession, data_dir: str, *, more_than: int = config.MORE_THAN,
                 hour: int = config.HOUR, k: int = config.TOP_K, divisor: int = config.DIVISOR,
                 like_above: int = config.LIKE_ABOVE, box: config.BoundingBox = config.CITY_BOX,
                 grid: config.Grid = config.CITY_GRID):
        self.spark = spark
        self.data_dir = data_dir
        self.more_than = more_than
        self.hour = hour
        self.k = k
        self.divisor = divisor
        self.like_above = like_above
        self.box = box
        self.grid = grid

    # -- storage -----------------------------------------------------------
    @cached_property
    def work_dir(self) -> str:
        return dataset_dir(self.spark, self.data_dir)

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, f"{self.work_dir}/tables")

    def cut(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

        For tables that one job reads several times, and for loops of merges.
        Unlike cached blocks, the files belong to this call alone, so a later
        job over changed raw files can't pick up old rows.
        """
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    # -- raw tables --------------------------------------------------------
    @cached_property
    def businesses(self) -> DataFrame:
        return raw.businesses(self.spark, self.data_dir)

    @cached_property
    def reviews(self) -> DataFrame:
        return raw.reviews(self.spark, self.data_dir)

    @cached_property
    def user_lines(self) -> DataFrame:
        return raw.user_lines(self.spark, self.data_dir)

    @cached_property
    def geo_posts(self) -> DataFrame:
        return raw.geo_posts(self.spark, self.data_dir)

    @cached_property
    def probe_profiles(self) -> DataFrame:
        return raw.probe_profiles(self.spark, self.data_dir)

    # -- study area --------------------------------------------------------
    @cached_property
    def area_records(self) -> DataFrame:
        """Business rows of in-area restaurants, with their cell."""
        boxed = area.in_city_box(area.restaurants(self.businesses), self.box)
        return boxed.withColumn("cell", grid_cell("latitude", "longitude", self.grid)).where(F.col("cell") >= 0)

    @cached_property
    def area_keys(self) -> DataFrame:
        return self.area_records.select("business_id", "cell")

    @cached_property
    def vectors(self) -> DataFrame:
        return items.item_vectors(self.area_records)

    # -- likes and profiles -----------------------------------------------
    @cached_property
    def likes(self) -> DataFrame:
        return likes.in_area_likes(self.reviews, self.area_keys, self.like_above)

    @cached_property
    def user_sums(self) -> DataFrame:
        return profiles.user_vector_sums(self.likes, self.vectors)

    @cached_property
    def active_sums(self) -> DataFrame:
        return profiles.active_sums(self.user_sums, self.more_than)

    # -- posts ---------------------------------------------------------------
    @cached_property
    def clean_posts(self) -> DataFrame:
        return activity.clean_geo_posts(self.geo_posts)

    @cached_property
    def hour_counts(self) -> DataFrame:
        return activity.cell_hour_counts(self.clean_posts, self.grid)

    @cached_property
    def at_hour(self) -> DataFrame:
        return activity.posts_at_hour(self.hour_counts, self.hour)
