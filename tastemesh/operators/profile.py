"""Profiling statistics and reports for raw inputs and loaded ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.operators.joins import lookup_table, lookup_table_or_none, union_all
from tastemesh.operators.ranking import take_top_n, top_k
from tastemesh.schemas import MEMBERSHIP_KEY, RATING_KEY
from tastemesh.session import materialize_with_metrics
from tastemesh.settings import LONG_HISTORY_THRESHOLD, CATEGORY_COUNT_THRESHOLD


def compute_rating_counts(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact counts of `businesses`, `rating_rows`, `users` and `rated_pairs`, overall or per group."""
    return ratings.groupBy(*by).agg(
        F.count_distinct("business_id").alias("businesses"),
        F.count("*").alias("rating_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(*RATING_KEY).alias("rated_pairs"),
    )


def compute_activity_histogram(ratings: DataFrame) -> DataFrame:
    """Return exact and cumulative (at least N) histograms of rating rows per user and per business."""
    entity_ids = ratings.select(
        F.col("user_id").alias("user"), F.col("business_id").alias("business")
    )
    histogram = (
        entity_ids.unpivot([], ["user", "business"], "entity", "member")
        .dropna()
        .groupBy("entity", "member")
        .agg(F.count("*").alias("rating_rows"))
        .groupBy("entity", "rating_rows")
        .agg(F.count("*").alias("members"))
    )
    # N rows yield at most sqrt(2N) distinct counts, so each window partition stays small.
    cumulative_window = Window.partitionBy("entity").orderBy(F.desc("rating_rows"))
    return histogram.withColumn(
        "members_at_least", F.sum("members").over(cumulative_window)
    )


def get_users_with_min_ratings(ratings: DataFrame, min_ratings: int = 3) -> DataFrame:
    """Return `user_id, rating_count` for users with at least `min_ratings` ratings."""
    counts = ratings.groupBy("user_id").agg(F.count("*").alias("rating_count"))
    return counts.where(F.col("rating_count") >= min_ratings)


def get_most_active_users(ratings: DataFrame, n: int) -> DataFrame:
    """Return the top `n` users ranked by `rating_rows`."""
    counts = (
        ratings.where(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("rating_rows"))
    )
    return take_top_n(counts, [F.desc("rating_rows"), "user_id"], n)


def get_most_reviewed_businesses(businesses: DataFrame, n: int) -> DataFrame:
    """Return the top `n` businesses ranked by the review count in their metadata."""
    return take_top_n(businesses, [F.desc("num_reviews"), "business_id"], n)


def rating_totals(ratings: DataFrame) -> DataFrame:
    """Return `total_ratings` and `rating_sum` per business. Unlike a mean, these can be updated incrementally."""
    return ratings.groupBy("business_id").agg(
        F.count("*").alias("total_ratings"), F.sum("rating").alias("rating_sum")
    )


def compute_mean_ratings(totals: DataFrame) -> DataFrame:
    """Compute `business_id, total_ratings, avg_rating` from the output of `rating_totals`."""
    return totals.withColumn(
        "avg_rating", F.col("rating_sum") / F.col("total_ratings")
    ).drop("rating_sum")


def build_category_vocabulary(memberships: DataFrame) -> DataFrame:
    """Return each category with its `businesses` count and the overall `vocabulary_size`."""
    categories, vocabulary_size = materialize_with_metrics(
        memberships.groupBy("category").agg(F.count("*").alias("businesses")),
        F.count("*"),
    )
    return categories.withColumn("vocabulary_size", F.lit(vocabulary_size).cast("long"))


def sprawling_businesses(memberships: DataFrame) -> DataFrame | None:
    """Return a `business_id, category_count` lookup table of businesses with many categories, or None if empty."""
    counts = memberships.groupBy("business_id").agg(
        F.count("*").alias("category_count")
    )
    return lookup_table_or_none(
        counts.where(F.col("category_count") > CATEGORY_COUNT_THRESHOLD.of(counts))
    )


def get_favorite_categories(ratings: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each user's most rated `category` and its `rating_count`, breaking ties by category name.

    Categories are joined to each rating as an array and exploded only after repartitioning by user, which avoids skew
    from popular businesses. Users who would explode into very many rows are instead aggregated across tasks.
    """
    memberships = lookup_table(memberships)
    high_fanout_businesses = sprawling_businesses(memberships)
    regular_memberships = memberships
    skewed_users = get_users_with_min_ratings(
        ratings, LONG_HISTORY_THRESHOLD.of(ratings) + 1
    ).select("user_id")
    if high_fanout_businesses is not None:
        regular_memberships = memberships.join(
            high_fanout_businesses, "business_id", "left_anti"
        )
        skewed_users = skewed_users.union(
            ratings.join(high_fanout_businesses, "business_id").select("user_id")
        ).distinct()
    skewed_users = lookup_table_or_none(skewed_users)

    category_arrays = lookup_table(
        regular_memberships.groupBy("business_id").agg(
            F.collect_list("category").alias("categories")
        )
    )
    regular_ratings = (
        ratings
        if skewed_users is None
        else ratings.join(skewed_users, "user_id", "left_anti")
    )
    user_categories = (
        regular_ratings.join(category_arrays, "business_id")
        .select("user_id", "categories")
        .repartition("user_id")
    )
    favorites = _select_top_category(
        user_categories.select("user_id", F.explode("categories").alias("category"))
    )
    if skewed_users is None:
        return favorites
    return favorites.union(
        _select_top_category(
            _build_category_votes(
                ratings.join(skewed_users, "user_id", "left_semi"),
                memberships,
                high_fanout_businesses,
            )
        )
    )


def filter_by_categories(records: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return the metadata records that contain an exact match for at least one of `categories`."""
    return records.where(
        F.arrays_overlap("category", F.lit(list(categories)).cast("array<string>"))
    )


def _build_category_votes(
    ratings: DataFrame, memberships: DataFrame, high_fanout_businesses: DataFrame | None
) -> DataFrame:
    if high_fanout_businesses is None:
        return ratings.join(memberships, "business_id")
    # Limit join fan-out: for each user's business with the most categories, only the first category by name and
    # those shared with the user's other ratings can rank first.
    high_fanout_ratings = ratings.join(high_fanout_businesses, "business_id")
    max_fanout_ratings = top_k(
        high_fanout_ratings, ["user_id"], [F.desc("category_count"), "business_id"], 1
    )
    max_fanout_ratings = lookup_table(max_fanout_ratings.select(RATING_KEY))
    other_votes = ratings.join(max_fanout_ratings, RATING_KEY, "left_anti").join(
        memberships, "business_id"
    )
    first_categories = lookup_table(
        memberships.groupBy("business_id").agg(F.min("category").alias("category"))
    )
    overlapping_votes = (
        other_votes.select("user_id", "category")
        .join(max_fanout_ratings, "user_id")
        .join(memberships, MEMBERSHIP_KEY)
    )
    return union_all(
        other_votes,
        overlapping_votes.unionByName(
            max_fanout_ratings.join(first_categories, "business_id")
        ).distinct(),
    )


def _select_top_category(votes: DataFrame) -> DataFrame:
    counts = votes.groupBy("user_id", "category").agg(
        F.count("*").alias("rating_count")
    )
    return top_k(counts, ["user_id"], [F.desc("rating_count"), "category"], 1).drop(
        "rank"
    )
