"""Recommender registry and entry points for serving single and batch requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.dataset import Dataset, run_with_short_ids
from tastemesh.operators.joins import lookup_table
from tastemesh.recommend.co_rated import co_rated
from tastemesh.recommend.demand import (
    DEFAULT_MAX_RESULTS,
    Recommender,
    SingleRequest,
    answer,
)
from tastemesh.recommend.hybrid import hybrid, hybrid_graph, hybrid_relational
from tastemesh.recommend.item_based import item_based
from tastemesh.recommend.popular import (
    by_actual_ratings,
    by_listed_figures,
    make_popularity_recommender,
    with_fallback,
)
from tastemesh.recommend.user_based import (
    build_category_demand,
    expert_based,
    build_favorite_demand,
    user_based,
)
from tastemesh.session import run_concurrently
from tastemesh.sources.store import Store

RECOMMENDERS: dict[str, Recommender] = {
    "co_rated": co_rated,
    "co_rated_or_listed": with_fallback(co_rated, "co_rated", by_listed_figures),
    "co_rated_or_live": with_fallback(co_rated, "co_rated", by_actual_ratings),
    "user_based": user_based,
    "user_based_or_listed": with_fallback(user_based, "user_based", by_listed_figures),
    "user_based_or_live": with_fallback(user_based, "user_based", by_actual_ratings),
    "expert_based": expert_based,
    "item_based": item_based,
    "hybrid": hybrid,
    "hybrid_relational": hybrid_relational,
    "hybrid_graph": hybrid_graph,
    "popular_listed": make_popularity_recommender(by_listed_figures),
    "popular_live": make_popularity_recommender(by_actual_ratings),
}

DEFAULT_METHOD = "co_rated_or_listed"


def recommend(
    dataset: Dataset, requests: DataFrame, method: str = DEFAULT_METHOD
) -> DataFrame:
    """Generate recommendations for `request_id, user_id, category, max_results` rows with one of the `RECOMMENDERS`.

    Each output row contains the request, `rank`, `business_id`, the recommender's scores, and the business's
    `business_name`, `listed_rating` and `listed_reviews`.
    """
    recommendations, business_details = run_concurrently(
        requests.sparkSession,
        lambda: run_with_short_ids(
            partial(answer, recommender=RECOMMENDERS[method]), dataset, requests
        ),
        lambda: lookup_table(_get_business_details(dataset)),
    )
    return _add_business_details(recommendations, business_details, "request_id")


def recommend_one(
    dataset: Dataset,
    user_id: str | None,
    category: str,
    max_results: int | None = None,
    method: str = DEFAULT_METHOD,
) -> DataFrame:
    """Return the recommendations for a single request, ordered by rank."""
    limit = DEFAULT_MAX_RESULTS if max_results is None else max_results
    ranked = RECOMMENDERS[method](SingleRequest(dataset, user_id, category, limit))
    return _add_business_details(
        lookup_table(ranked.where(F.col("rank") <= limit)),
        _get_business_details(dataset),
    ).orderBy("rank")


def recommend_in_favorite_category(
    dataset: Dataset, method: str, k: int = 5, users: DataFrame | None = None
) -> DataFrame:
    """Return the top `k` recommendations in each user's favorite category, using one of the `RECOMMENDERS`.

    `users` must be distinct and defaults to all users.
    """

    def run_recommender(
        encoded_dataset: Dataset, encoded_users: DataFrame | None = None
    ) -> DataFrame:
        return RECOMMENDERS[method](
            build_favorite_demand(
                encoded_dataset,
                k,
                None if encoded_users is None else lookup_table(encoded_users),
            )
        )

    return (
        run_with_short_ids(run_recommender, dataset)
        if users is None
        else run_with_short_ids(run_recommender, dataset, users)
    )


def precompute_recommendations(
    store: Store,
    dataset: Dataset,
    category: str,
    k: int = 5,
    table: str = "recommendations",
) -> None:
    """Overwrite `table` with every user's top `k` user-based recommendations in one category."""
    store.replace(
        table,
        run_with_short_ids(
            lambda encoded_dataset: user_based(
                build_category_demand(encoded_dataset, category, k)
            ),
            dataset,
        ),
    )
    store.publish()


def _get_business_details(dataset: Dataset) -> DataFrame:
    listed_cols = F.col("avg_rating").alias("listed_rating"), F.col(
        "num_reviews"
    ).alias("listed_reviews")
    return dataset.businesses.select("business_id", "business_name", *listed_cols)


def _add_business_details(
    recommendations: DataFrame, business_details: DataFrame, *prefix_cols: str
) -> DataFrame:
    leading_cols = [
        *prefix_cols,
        "user_id",
        "category",
        "rank",
        "business_id",
        "business_name",
    ]
    enriched = recommendations.join(business_details, "business_id")
    return enriched.select(
        *leading_cols, *(name for name in enriched.columns if name not in leading_cols)
    )
