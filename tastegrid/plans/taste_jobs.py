"""Jobs about users' taste: drift, segments, reasons, predictions, and lists from other people's likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import config
from tastegrid.functions.features import flat_item_vector
from tastegrid.operators import area, companions, evaluation, likes, profiles, ranking, ratings, segments, variety
from tastegrid.operators.joins import semi_join
from tastegrid.plans.context import RecommenderData
from tastegrid.plans.jobs import adjusted_lists, recall_by_user, scoring_inputs
from tastegrid.sources import text


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each active user's profile of the last year of likes lies from their all-time profile."""
    ctx = RecommenderData(spark, data_dir)
    liked = ctx.reviews.where(F.col("stars") > ctx.like_above)
    kept = semi_join(liked, ctx.area_keys.select("business_id"), "business_id", config.BROADCAST_KEY_ROWS)
    dated = ctx.cut(likes.distinct_reviews(kept, ("review_id", "user_id", "business_id", "date"))
                    .select("user_id", "business_id", likes.real_day("date").alias("day")))
    year_ago = dated.agg(F.add_months(F.max("day"), -12)).first()[0]
    return profiles.profile_drift(dated, ctx.vectors, year_ago, ctx.more_than)


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users with likes in eight segments of similar preference profiles."""
    ctx = RecommenderData(spark, data_dir)
    return segments.taste_segments(profiles.profiles_from_sums(ctx.user_sums), ctx.cut)


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three features that explain each row of the crowding-adjusted lists."""
    ctx = RecommenderData(spark, data_dir)
    users, vectors, keys, n_users, n_items = scoring_inputs(ctx)
    items = ranking.candidates_with_counts(vectors, keys, ranking.single_hour_counts(ctx.at_hour), 1)
    lists = ranking.recommend_adjusted(users, items, ctx.k, ctx.divisor, n_users, n_items)
    return ranking.recommendation_reasons(lists, users, vectors)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stars of held-out in-area ratings, learnt from all other in-area ratings."""
    ctx = RecommenderData(spark, data_dir)
    rated = likes.in_area_reviews(ctx.reviews.where(F.col("stars").between(1, 5)), ctx.area_keys)
    split = ctx.cut(evaluation.holdout_split(rated.withColumn("stars", F.col("stars").cast("int"))))
    held_out = split.where("side = 'test'").select("review_id", "user_id", "business_id", "stars")
    predicted = ratings.predict_stars(split.where("side = 'train'"), held_out, ctx.cut)
    return predicted.select("review_id", "user_id", "business_id", "stars", "predicted")


def feature_star_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stars each restaurant feature goes with, over all in-area ratings."""
    ctx = RecommenderData(spark, data_dir)
    rated = likes.in_area_reviews(ctx.reviews.where(F.col("stars").between(1, 5)), ctx.area_keys)
    return ratings.feature_star_effects(rated, ctx.vectors)


def also_liked_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten restaurants that those who like a restaurant also like most."""
    ctx = RecommenderData(spark, data_dir)
    return companions.also_liked(ctx.likes, checkpoint=ctx.cut)


def recommend_from_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 restaurants that most of a user's friends like."""
    ctx = RecommenderData(spark, data_dir)
    return companions.liked_by_friends(companions.friendships(ctx.user_lines), ctx.likes, ctx.k)


def vary_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crowding-adjusted lists reordered so that neighbouring restaurants differ."""
    ctx = RecommenderData(spark, data_dir)
    lists, _ = adjusted_lists(ctx)
    return variety.vary_recommendations(lists, ctx.vectors)


def recall_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean holdout recall at k = 100 and 200 with its 95% interval."""
    return evaluation.recall_error_bars(recall_by_user(spark, data_dir))


def area_from_text(spark: SparkSession, points_dir: str, attributes_dir: str, rejected_dir: str) -> DataFrame:
    """(business_id, latitude, longitude, cell, vector) of in-area restaurants, from two text exports alone.

    ``points_dir`` holds lines [id,latitude,longitude], ``attributes_dir`` lines
    [id,a1,a2,...].  Lines that fit neither layout are written to ``rejected_dir``.
    """
    points, bad_points = text.parse_id_point(text.read_lines(spark, points_dir))
    attributes, bad_attributes = text.parse_id_attributes(text.read_lines(spark, attributes_dir))
    text.write_lines(bad_points.union(bad_attributes), rejected_dir)
    located = area.with_cell(area.in_city_box(points), config.CITY_GRID).where("cell >= 0")
    vectors = attributes.select("business_id", flat_item_vector().alias("vector"))
    return located.join(vectors, "business_id").select("business_id", "latitude", "longitude", "cell", "vector")
