"""Popularity rankings per category, also used as a fallback when a recommender returns no results for a request."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.dataset import Dataset
from tastemesh.operators.joins import lookup_table, union_all
from tastemesh.operators.profile import compute_mean_ratings
from tastemesh.operators.ranking import Order, join_top_ranked, top_k
from tastemesh.recommend.demand import (
    DEFAULT_MAX_RESULTS,
    REQUEST_KEY,
    Demand,
    Recommender,
)
from tastemesh.session import run_concurrently, materialize_result

# Takes a dataset, category memberships and k, and returns the top k businesses per category.
Popularity = Callable[[Dataset, DataFrame, int], DataFrame]


def rank_by_listed_rating(
    businesses: DataFrame, memberships: DataFrame, k: int = DEFAULT_MAX_RESULTS
) -> DataFrame:
    """Rank by the `avg_rating` and `num_reviews` in the metadata. Businesses without ratings are included."""
    stats = businesses.select(
        "business_id", "business_name", "avg_rating", "num_reviews"
    )
    return _top_k_per_category(memberships, stats, "num_reviews", k)


def by_listed_figures(
    dataset: Dataset, memberships: DataFrame, k: int = DEFAULT_MAX_RESULTS
) -> DataFrame:
    """Apply `rank_by_listed_rating` to a dataset's businesses."""
    return rank_by_listed_rating(dataset.businesses, memberships, k)


def by_actual_ratings(
    dataset: Dataset, memberships: DataFrame, k: int = DEFAULT_MAX_RESULTS
) -> DataFrame:
    """Rank by the mean and count of the ratings in the dataset. Businesses without ratings are excluded."""
    stats = compute_mean_ratings(dataset.rating_totals).join(
        dataset.businesses.drop("avg_rating"), "business_id"
    )
    stats = stats.select("business_id", "business_name", "avg_rating", "total_ratings")
    return _top_k_per_category(memberships, stats, "total_ratings", k)


def make_popularity_recommender(popularity: Popularity) -> Recommender:
    """Build a recommender that returns the requested category's ranking, including businesses the user has rated."""

    def recommend(demand: Demand) -> DataFrame:
        ranked = popularity(demand.dataset, demand.listed, demand.depth).drop(
            "business_name"
        )
        return join_top_ranked(demand.wishes, lookup_table(ranked), ["category"])

    return recommend


def with_fallback(
    recommender: Recommender, source: str, popularity: Popularity
) -> Recommender:
    """Wrap `recommender` to fall back to `popularity` for requests with no results. Partial results are not padded.

    Adds a `source` column containing the given name or "fallback". Fallback rows have no scores.
    """

    def recommend(demand: Demand) -> DataFrame:
        def build_popularity_lookup() -> DataFrame:
            ranked = popularity(demand.dataset, demand.listed, demand.depth)
            return lookup_table(ranked.select("category", "rank", "business_id"))

        personalized, popular = run_concurrently(
            demand.spark,
            lambda: materialize_result(lambda: recommender(demand)),
            build_popularity_lookup,
        )
        unmatched_requests = demand.wishes.join(
            personalized.where(F.col("rank") == 1), REQUEST_KEY, "left_anti"
        )
        return union_all(
            personalized.withColumn("source", F.lit(source)),
            join_top_ranked(unmatched_requests, popular, ["category"]).withColumn(
                "source", F.lit("fallback")
            ),
        )

    return recommend


def get_popularity_order(count_col: str) -> Order:
    """Return the sort order: `avg_rating` and `count_col` descending, then name and id ascending."""
    return [
        F.desc("avg_rating"),
        F.desc(count_col),
        F.asc_nulls_last("business_name"),
        "business_id",
    ]


def _top_k_per_category(
    memberships: DataFrame, stats: DataFrame, count_col: str, k: int
) -> DataFrame:
    ranked = top_k(
        memberships.join(lookup_table(stats), "business_id"),
        ["category"],
        get_popularity_order(count_col),
        k,
    )
    return ranked.select("category", "rank", *stats.columns)
