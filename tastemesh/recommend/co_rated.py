"""Recommend businesses by how many of a user's co-raters (users who rated any of the same businesses) rated them.

A score has three components. The user's co-rater cohort (`crowds`) is counted through a shared list, heavy users
outside the cohort through a matrix product, and the remaining co-raters term by term.

When users have rated many different sets of popular businesses, few of them share a cohort, so pruning limits the
work instead. Counting only the raters of a user's most popular business gives lower bounds on the final scores, and
thus a lower bound (`floor`) on the score of the last result. No score exceeds the business's rater count, so a
business with fewer raters than that bound cannot reach the top k and is never scored.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.co_raters import CoRaters, co_raters
from tastemesh.operators.joins import lookup_table, union_all
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.prepare import get_distinct_users, filter_by_keys
from tastemesh.recommend.demand import (
    CANDIDATE_KEY,
    LIST_KEY,
    REQUEST_KEY,
    Demand,
    SingleRequest,
    build_batch_filters,
)
from tastemesh.recommend.scores import Scores, SharedLists
from tastemesh.session import run_concurrently, materialize, materialize_result
from tastemesh.settings import MAX_LINKS_PER_BATCH


def co_rated(demand: Demand) -> DataFrame:
    """Rank unseen businesses by `score`, the number of co-raters who rated them. Rating values are ignored."""
    ranked = (
        _rank_candidates(demand, _score_single_user(demand))
        if isinstance(demand, SingleRequest)
        else _recommend_in_batches(demand)
    )
    return ranked.withColumnRenamed("units", "score")


def _recommend_in_batches(demand: Demand) -> DataFrame:
    """Build the bitmaps once, then score users. With many edges, batch them so only one batch's terms are on disk."""
    matrix = demand.dataset.co_rated_part(demand.users)
    found = co_raters(matrix, demand.users)
    if found.links <= MAX_LINKS_PER_BATCH.of(demand.wishes):
        return _rank_candidates(demand, _for_many_users(demand, matrix, found))

    def rank_batch(batch_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        batch = demand.part(batch_filter)
        most_popular = None if found.busiest is None else batch_filter(found.busiest)
        batch_co_raters = replace(
            found,
            crowds=batch_filter(found.crowds),
            others=batch_filter(found.others),
            busiest=most_popular,
        )
        return _rank_candidates(batch, _for_many_users(batch, matrix, batch_co_raters))

    return union_all(
        *(
            materialize_result(partial(rank_batch, batch_filter))
            for batch_filter in build_batch_filters()
        )
    )


def _rank_candidates(demand: Demand, scores: Scores) -> DataFrame:
    return demand.rank(
        replace(scores, all_positive=True).contenders(demand), [F.desc("units")]
    )


def _score_single_user(demand: SingleRequest) -> Scores:
    """Look up the co-raters and their ratings directly, since there is no work to share across users."""
    matrix = demand.dataset.matrix
    raters = get_distinct_users(
        matrix.matching(lookup_table(demand.history.select("business_id")))
    )
    co_rater_ratings = matrix.matching(lookup_table(raters)).join(
        demand.listed, "business_id"
    )
    return Scores(
        co_rater_ratings.withColumns(
            {"user_id": demand.user_id, "units": F.lit(1)}
        ).select(*CANDIDATE_KEY, "units")
    )


def _for_many_users(demand: Demand, matrix: RatingMatrix, found: CoRaters) -> Scores:
    if found.prolific is None:
        return _score_with_bitmaps(demand, found)

    non_cohort, heavy_user_bits = run_concurrently(
        demand.spark,
        lambda: materialize(found.others),
        lambda: lookup_table(found.prolific),
    )
    heavy_user_bits = heavy_user_bits.toDF("neighbor_id", "word", "seat")
    user_edges = (
        non_cohort.join(heavy_user_bits, "word")
        .where("bits & seat != 0")
        .selectExpr("user_id", "neighbor_id", "1L AS weight")
    )
    item_edges = matrix.ratings.selectExpr(
        "user_id AS neighbor_id", "business_id", "1 AS rating"
    )
    heavy_user_masks = lookup_table(
        heavy_user_bits.groupBy("word").agg(F.bit_or("seat").alias("taken"))
    )
    regular_bitmaps = non_cohort.join(heavy_user_masks, "word", "left").selectExpr(
        "user_id", "word", "bits & ~coalesce(taken, 0) AS bits"
    )
    bitmap_scores, product_scores = run_concurrently(
        demand.spark,
        lambda: _score_with_bitmaps(
            demand, replace(found, others=regular_bitmaps.where("bits != 0"))
        ),
        lambda: Scores.of_product(
            demand,
            user_edges,
            item_edges.join(heavy_user_bits, "neighbor_id", "left_semi"),
            _get_count_terms(),
        ),
    )
    return bitmap_scores + product_scores


def _score_with_bitmaps(demand: Demand, found: CoRaters) -> Scores:
    """Count cohort and non-cohort co-raters. With at most one popular business, pruning is not worth the cost."""
    non_cohort = found.others.withColumnRenamed("word", "neighbor_id")
    rater_bitmaps = found.audiences.toDF("business_id", "neighbor_id", "rater_bits")
    if found.busiest is None:
        direct_counts = _count_bitmap_intersection(
            demand.reach(non_cohort, rater_bitmaps)
        )
        return Scores(
            direct_counts.select(*CANDIDATE_KEY, "units"),
            (_build_shared_lists(demand, found.crowds, found.members, rater_bitmaps),),
        )

    rater_counts = rater_bitmaps.groupBy("business_id").agg(
        F.sum(F.bit_count("rater_bits")).alias("raters")
    )
    rater_counts, lower_bounds = run_concurrently(
        demand.spark,
        lambda: lookup_table(rater_counts),
        lambda: _compute_score_lower_bounds(demand, found, rater_bitmaps),
    )
    rater_bitmaps = rater_bitmaps.join(rater_counts, "business_id")
    direct_counts = _count_bitmap_intersection(
        demand.reach(non_cohort, rater_bitmaps, lower_bounds).where("raters >= floor")
    )
    return Scores(
        direct_counts.select(*CANDIDATE_KEY, "units"),
        (
            _build_shared_lists(
                demand, found.crowds, found.members, rater_bitmaps, lower_bounds
            ),
        ),
    )


def _compute_score_lower_bounds(
    demand: Demand, found: CoRaters, rater_bitmaps: DataFrame
) -> DataFrame:
    """Return a lookup table with each request's `floor`, a lower bound on the score of its last result."""
    most_popular = materialize(found.busiest)
    shared_lists = _build_shared_lists(
        demand,
        most_popular,
        filter_by_keys(found.audiences, most_popular.select("business_id").distinct()),
        rater_bitmaps,
    )
    partial_ranking = _rank_candidates(
        demand,
        Scores(demand.seen.limit(0).withColumn("units", F.lit(0)), (shared_lists,)),
    )
    kth_results = demand.wishes.withColumnRenamed("depth", "rank").join(
        partial_ranking, [*REQUEST_KEY, "rank"], "left"
    )
    return lookup_table(
        kth_results.select(*REQUEST_KEY, F.zeroifnull("units").alias("floor"))
    )


def _build_shared_lists(
    demand: Demand,
    crowds: DataFrame,
    members: DataFrame,
    rater_bitmaps: DataFrame,
    lower_bounds: DataFrame | None = None,
) -> SharedLists:
    """Build one list per cohort and category. With `lower_bounds`, prune businesses that can reach no user's bound."""
    subscribers = crowds.toDF("user_id", "list_id").join(
        demand.wish_keys if lower_bounds is None else lower_bounds, "user_id"
    )
    members = members.toDF("list_id", "neighbor_id", "bits")
    total_units = F.sum("units").alias("units")
    if lower_bounds is None:
        overlaps = _count_bitmap_intersection(
            members.join(
                rater_bitmaps.join(demand.listed, "business_id", "left_semi"),
                "neighbor_id",
            )
        )
        entries = (
            overlaps.groupBy("list_id", "business_id")
            .agg(total_units)
            .join(demand.listed, "business_id")
        )
    else:
        min_bounds = lookup_table(
            subscribers.groupBy(*LIST_KEY).agg(F.min("floor").alias("floor"))
        )
        overlaps = _count_bitmap_intersection(
            members.join(
                rater_bitmaps.join(demand.listed, "business_id"), "neighbor_id"
            )
        )
        entries = (
            overlaps.join(min_bounds, LIST_KEY)
            .where("raters >= floor")
            .groupBy(*LIST_KEY, "business_id")
            .agg(total_units)
        )
    return SharedLists(
        subscribers.select(*REQUEST_KEY, "list_id"),
        entries,
        _get_count_terms(),
        order=[F.desc("units")],
    )


def _get_count_terms() -> dict[str, Column]:
    return {"units": F.col("units")}


def _count_bitmap_intersection(joined_bitmaps: DataFrame) -> DataFrame:
    """Add `units`, the number of users present in both bitmap words, and drop rows with an empty intersection."""
    return joined_bitmaps.withColumn(
        "units", F.expr("bit_count(bits & rater_bits)")
    ).where("units > 0")
