"""Hybrid recommenders that rank by the unweighted sum of a user-based and a business-based score.

The user-based score always comes from `user_based`. The business-based score has three variants: `hybrid` is the
recommended one; the other two reproduce the results of relational and graph database deployments, for comparison.
All sort by `total_score`, then the business's listed `avg_rating`, both descending.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.scores import from_fixed_point
from tastemesh.operators.joins import lookup_table, union_all
from tastemesh.operators.ranking import join_top_ranked, top_k
from tastemesh.recommend.demand import CANDIDATE_KEY, REQUEST_KEY, Demand
from tastemesh.recommend.item_based import (
    compute_business_scores,
    get_similar_business_ratings,
    weighted_rating,
)
from tastemesh.recommend.one_way import compute_one_way_sums
from tastemesh.recommend.user_based import recommend_in_batches, user_scores
from tastemesh.schemas import RATING_KEY
from tastemesh.session import run_concurrently, materialize


def hybrid(demand: Demand) -> DataFrame:
    """Rank unseen businesses in the requested category by both scores. A candidate needs only one of them."""
    avg_ratings, *_ = run_concurrently(
        demand.spark,
        lambda: _get_avg_rating_lookup(demand),
        lambda: demand.neighbors,
        lambda: demand.dataset.business_links,
    )

    def rank_batch(batch: Demand) -> DataFrame:
        user_based_scores, business_based_scores = run_concurrently(
            batch.spark,
            lambda: user_scores(batch),
            lambda: compute_business_scores(batch),
        )
        return _rank_candidates(
            batch,
            (user_based_scores + business_based_scores).contenders(batch, avg_ratings),
            avg_ratings,
        )

    return recommend_in_batches(demand, rank_batch, scores=2)


def hybrid_relational(demand: Demand) -> DataFrame:
    """Rank with a business-based score over already-rated businesses only, in any category; equal terms count once."""
    avg_ratings = _get_avg_rating_lookup(demand)

    def score_seen_businesses() -> DataFrame:
        terms = get_similar_business_ratings(
            demand.dataset, demand.history, demand.history
        )
        scores = terms.groupBy(*RATING_KEY).agg(F.sum(weighted_rating()).alias("units"))
        return join_top_ranked(
            demand.wishes,
            _top_k_per_user(scores, avg_ratings, demand.depth),
            ["user_id"],
        )

    unseen, seen = run_concurrently(
        demand.spark,
        lambda: user_scores(demand).contenders(demand, avg_ratings),
        score_seen_businesses,
    )
    return _rank_candidates(
        demand,
        union_all(
            unseen, seen.select(*CANDIDATE_KEY, "units", F.lit(0).alias("user_units"))
        ),
        avg_ratings,
    )


def hybrid_graph(demand: Demand) -> DataFrame:
    """Rank with a business-based score from directed similarity, in any category. A request needs both scores."""
    user_based_scores, _, avg_ratings = run_concurrently(
        demand.spark,
        lambda: user_scores(demand).computed(),
        lambda: demand.dataset.business_links,
        lambda: _get_avg_rating_lookup(demand),
    )
    directed_scores, user_based_scores, top_list_entries = compute_one_way_sums(
        demand, user_based_scores, avg_ratings
    )

    # A candidate with no user-based score can only reach the top k if it is among the top business-based scores.
    # Read one extra row for each negative user-based term.
    depths, max_depth = demand.deepened(user_based_scores.own.where(F.col("units") < 0))
    top_businesses = join_top_ranked(
        depths, _top_k_per_user(directed_scores, avg_ratings, max_depth), ["user_id"]
    )
    list_matches = (
        shared_lists.match(demand.as_candidates(directed_scores.select(RATING_KEY)))
        for shared_lists in user_based_scores.shared
    )
    scores = user_based_scores.completed(
        demand,
        [
            *top_list_entries,
            *(df.select(CANDIDATE_KEY) for df in (top_businesses, *list_matches)),
        ],
    )

    scores = scores.join(
        directed_scores.withColumnRenamed("units", "business_units"), RATING_KEY, "left"
    )
    scores = materialize(
        scores.withColumn("units", F.col("units") + F.zeroifnull("business_units"))
    )
    min_support = scores.groupBy(*REQUEST_KEY).agg(
        F.least(F.max("neighbor_count"), F.count("business_units")).alias("weaker")
    )
    return _rank_candidates(
        demand,
        scores.join(
            lookup_table(min_support.where(F.col("weaker") > 0)),
            REQUEST_KEY,
            "left_semi",
        ),
        avg_ratings,
    )


def score_all_candidates(demand: Demand) -> DataFrame:
    """Return every `hybrid` candidate with both scores and the number of terms in each, without a top-k limit."""
    user_based_scores, business_based_scores = run_concurrently(
        demand.spark,
        lambda: user_scores(demand),
        lambda: compute_business_scores(demand),
    )
    return (
        (user_based_scores + business_based_scores)
        .totals(demand)
        .select(
            *CANDIDATE_KEY, *_get_score_columns(), "neighbor_count", "similar_count"
        )
    )


def _get_avg_rating_lookup(demand: Demand) -> DataFrame:
    return lookup_table(demand.dataset.businesses.select("business_id", "avg_rating"))


def _get_ranking_order() -> list[Column]:
    return [F.desc("units"), F.desc("avg_rating")]


def _top_k_per_user(scores: DataFrame, avg_ratings: DataFrame, k: int) -> DataFrame:
    ranked = top_k(
        scores.join(avg_ratings, "business_id"),
        ["user_id"],
        [*_get_ranking_order(), "business_id"],
        k,
    )
    return materialize(ranked.drop("avg_rating"))


def _get_score_columns() -> list[Column]:
    return [
        from_fixed_point(F.col("user_units")).alias("user_based_score"),
        from_fixed_point(F.col("units") - F.col("user_units")).alias(
            "business_based_score"
        ),
        from_fixed_point(F.col("units")).alias("total_score"),
    ]


def _rank_candidates(
    demand: Demand, scores: DataFrame, avg_ratings: DataFrame
) -> DataFrame:
    return demand.rank(
        scores.join(avg_ratings, "business_id"), _get_ranking_order()
    ).select(*CANDIDATE_KEY, "rank", *_get_score_columns())
