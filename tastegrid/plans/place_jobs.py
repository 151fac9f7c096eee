"""Jobs about places: crowding around each restaurant and hours with unusual crowds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import activity
from tastegrid.plans.context import RecommenderData


def crowding_near_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts within 500 metres of each in-area restaurant for every hour of day, and the penalty they make."""
    ctx = RecommenderData(spark, data_dir)
    return activity.crowding_near(ctx.cut(ctx.area_records.select("business_id", "latitude", "longitude")), ctx.clean_posts)


def unusual_crowds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a grid cell has far more posts than in the week before."""
    ctx = RecommenderData(spark, data_dir)
    return activity.unusual_crowds(ctx.clean_posts, ctx.grid)
