"""Reviews, likes and active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.config import BROADCAST_KEY_ROWS, BROADCAST_VECTOR_ROWS, LIKE_ABOVE, MORE_THAN
from tastegrid.operators.joins import semi_join, small_side


def real_day(text: str) -> Column:
    """The day written as YYYY-MM-DD, or null when there is no such day."""
    return F.when(F.col(text).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def distinct_reviews(reviews: DataFrame, columns=("review_id", "user_id", "business_id", "stars")) -> DataFrame:
    """One row per review_id.  Repeated rows are identical copies, so any one is kept.

    Columns are pruned before the shuffle.  Because copies are identical, a
    plain ``distinct`` over the pruned columns keeps one row per review_id and
    runs as a hash aggregation with a map-side step, where deduplicating on
    the id alone would need a sort-based ``first`` per column.
    """
    return reviews.select(*columns).distinct()


def positive_ratings(reviews: DataFrame, above: int = LIKE_ABOVE) -> DataFrame:
    """Distinct reviews rated strictly above ``above`` stars (null stars excluded)."""
    return distinct_reviews(reviews.where(F.col("stars") > F.lit(above)),
                            ("review_id", "user_id", "business_id", "stars"))


def in_area_reviews(reviews: DataFrame, area_keys: DataFrame,
                    max_broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Distinct reviews of study-area businesses, whatever their rating."""
    kept = semi_join(reviews.select("review_id", "user_id", "stars", "business_id"),
                     area_keys.select("business_id"), "business_id", max_broadcast_rows)
    return distinct_reviews(kept, ("review_id", "user_id", "stars", "business_id"))


def in_area_likes(reviews: DataFrame, area_keys: DataFrame, above: int = LIKE_ABOVE,
                  max_broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """(review_id, user_id, stars int, business_id) of likes of study-area businesses.

    The rating filter and the semi-join run before deduplication, so only
    in-area likes are shuffled.
    """
    liked = reviews.where(F.col("stars") > F.lit(above))
    kept = in_area_reviews(liked, area_keys, max_broadcast_rows)
    return kept.select("review_id", "user_id", F.col("stars").cast("int").alias("stars"), "business_id")


def users_with_likes(likes: DataFrame) -> DataFrame:
    """Distinct users among like rows."""
    return likes.select("user_id").distinct()


def like_counts(likes: DataFrame) -> DataFrame:
    """(user_id, n_likes) over like rows; repeat likes of one business each count."""
    return likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_likes"))


def active_users(likes: DataFrame, more_than: int = MORE_THAN) -> DataFrame:
    """Users with more than ``more_than`` likes."""
    return like_counts(likes).where(F.col("n_likes") > F.lit(more_than))


def active_user_likes(likes: DataFrame, users: DataFrame,
                      max_broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Likes of the given users."""
    return semi_join(likes, users.select("user_id"), "user_id", max_broadcast_rows)


def likes_with_vectors(likes: DataFrame, vectors: DataFrame,
                       max_broadcast_rows: int = BROADCAST_VECTOR_ROWS) -> DataFrame:
    """Each like with its item's vector."""
    return likes.join(small_side(vectors.select("business_id", "vector"), max_broadcast_rows),
                      "business_id", "inner")


def most_liked(items: DataFrame, likes: DataFrame, left_out: DataFrame, k: int) -> DataFrame:
    """(business_id, rank) of the ``k`` items with the most likes, ties by business_id.

    ``left_out`` holds those of the likes that must not count.  They are subtracted per
    business, so the like rows themselves are never joined.
    """
    votes = (likes.select("business_id", F.lit(1).alias("vote"))
             .union(left_out.select("business_id", F.lit(-1).alias("vote")))
             .groupBy("business_id").agg(F.sum("vote").alias("n")))
    top = (items.select("business_id").join(votes, "business_id", "left")
           .select("business_id", F.coalesce("n", F.lit(0)).alias("n")).orderBy(F.desc("n"), "business_id").limit(k))
    return top.select("business_id", F.row_number().over(Window.orderBy(F.desc("n"), "business_id")).alias("rank"))
