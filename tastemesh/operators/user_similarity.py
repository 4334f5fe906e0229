"""User-user cosine similarity over co-rated businesses."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions.scores import cosine, rounded_cosine
from tastemesh.operators.joins import (
    symmetrize_pairs,
    broadcast_if_small,
    with_match_flag,
    size_in_bytes,
)
from tastemesh.operators.matrix import RatingMatrix, SortedMatrix, serial_number
from tastemesh.operators.overlap import (
    collect_shared_ratings,
    shared_ratings,
    sum_shared_ratings,
)
from tastemesh.operators.ranking import top_k
from tastemesh.schemas import USER_PAIR_KEY
from tastemesh.session import materialize, materialize_with_metrics
from tastemesh.settings import SMALL_REFRESH_THRESHOLD


@dataclass(frozen=True)
class NeighborRule:
    """Thresholds for two users to be neighbors. Both are inclusive, and the cosine is compared before rounding."""

    min_common_items: int = 3
    min_similarity: float = 0.3

    def holds(self) -> Column:
        """Return the rule as a predicate on the summed `cosine_terms` columns."""
        return (F.col("common") >= self.min_common_items) & (
            cosine(*_get_sum_columns()) >= self.min_similarity
        )


DEFAULT_NEIGHBOR_RULE = NeighborRule()

# The summed `cosine_terms` of a pair. In stored pairs, `xx` belongs to the user with the lower id.
PAIR_SUM_COLUMNS = ["common", "xy", "xx", "yy"]

# Once there is one selected user per this many ratings, nearly all ratings are relevant and pruning does not pay off.
_RATINGS_PER_USER = 100


def cosine_terms(
    rating_1: Column | str = "rating_1", rating_2: Column | str = "rating_2"
) -> dict[str, Column]:
    """Return one co-rated business's terms in a pair's sums. Doubles hold these integers exactly without overflow."""
    x, y = (
        (F.col(rating) if isinstance(rating, str) else rating).cast("double")
        for rating in (rating_1, rating_2)
    )
    return {"common": F.lit(1), "xy": x * y, "xx": x * x, "yy": y * y}


def similarity_score() -> Column:
    """Compute the rounded score to store from a pair's summed `cosine_terms`."""
    return rounded_cosine(*_get_sum_columns()).alias("similarity_score")


def user_similarity(
    matrix: RatingMatrix,
    rule: NeighborRule = DEFAULT_NEIGHBOR_RULE,
    touching: DataFrame | None = None,
) -> DataFrame:
    """Return `user_id_1 < user_id_2, similarity_score, common_rated_items` for every pair of neighbors.

    Ratings are neither mean-centered nor clamped. If `touching` is given, only pairs that include one of those
    users are computed.
    """
    return select_similar_pairs(compute_scored_pairs(matrix, rule, touching))


def compute_scored_pairs(
    matrix: RatingMatrix,
    rule: NeighborRule,
    touching: DataFrame | None = None,
    as_lower_id: bool = False,
) -> DataFrame:
    """Score all user pairs, or only those that include a user in `touching` (as the lower id, if `as_lower_id`)."""
    sums = sum_shared_ratings(matrix, rule.min_common_items, touching, cosine_terms)
    if as_lower_id:
        sums = sums.where(F.col("user_id_1") < F.col("user_id_2"))
    return score_pairs(
        normalize_pair_order(sums.withColumn("common", F.col("common").cast("long"))),
        rule,
    )


def score_pairs(sums: DataFrame, rule: NeighborRule) -> DataFrame:
    """Return the pairs with enough co-rated businesses, with their sums, `similarity_score` and `similar` flag."""
    eligible_pairs = sums.where(F.col("common") >= rule.min_common_items)
    return eligible_pairs.select(
        *USER_PAIR_KEY,
        *PAIR_SUM_COLUMNS,
        similarity_score(),
        rule.holds().alias("similar"),
    )


def select_similar_pairs(scored_pairs: DataFrame) -> DataFrame:
    """Filter the output of `score_pairs` to similar pairs and select the similarity table's columns."""
    common_items = F.col("common").cast("int").alias("common_rated_items")
    return scored_pairs.where("similar").select(
        *USER_PAIR_KEY, "similarity_score", common_items
    )


def normalize_pair_order(sums: DataFrame) -> DataFrame:
    """Reorder each pair so that the lower id comes first and `xx` holds its sum of squares."""
    is_ordered = F.col("user_id_1") < F.col("user_id_2")
    swaps = [USER_PAIR_KEY, USER_PAIR_KEY[::-1], ["xx", "yy"], ["yy", "xx"]]
    return sums.withColumns(
        {
            column: F.when(is_ordered, F.col(column)).otherwise(F.col(swap_column))
            for column, swap_column in swaps
        }
    )


def compute_pairs_for_users(
    matrix: RatingMatrix,
    rule: NeighborRule,
    users: DataFrame,
    as_lower_id: bool = False,
) -> DataFrame:
    """Score the pairs that include one of `users` (as the lower id, if `as_lower_id`).

    Ratings are never deleted, so the result covers every such pair that has ever been similar. If the users have few
    ratings in total, this takes two scans and one shuffle, limited to the ratings of the businesses they rated.
    """
    if (user_count := users.count()) > SMALL_REFRESH_THRESHOLD.of(users):
        # Materialize once: this many ids cannot prune a scan, and every read of a table with many changes would
        # shuffle all of it.
        ratings, rating_count = materialize_with_metrics(matrix.ratings, F.count("*"))
        matrix = RatingMatrix(ratings)
        if user_count * _RATINGS_PER_USER < rating_count:
            matrix = matrix.within_reach(users, rule.min_common_items)
        return compute_scored_pairs(matrix, rule, users, as_lower_id)

    user_ratings = matrix.matching(users).toDF("user_id_1", "business_id", "rating_1")
    user_ratings, size_bytes, row_count = materialize_with_metrics(
        user_ratings, size_in_bytes(user_ratings), F.count("*")
    )
    if row_count > SMALL_REFRESH_THRESHOLD.of(users):
        return compute_scored_pairs(
            matrix.within_reach(users, rule.min_common_items), rule, users, as_lower_id
        )

    user_ratings = broadcast_if_small(user_ratings, size_bytes)
    co_ratings = matrix.matching(user_ratings.select("business_id")).toDF(
        "user_id_2", "business_id", "rating_2"
    )
    co_ratings = co_ratings.withColumn(
        "visited", F.count("*").over(Window.partitionBy("user_id_2"))
    )
    candidate_ratings = with_match_flag(
        co_ratings.where(F.col("visited") >= rule.min_common_items),
        users.toDF("user_id_2"),
        "mutual",
    )
    is_ordered = F.col("user_id_1") < F.col("user_id_2")
    dedup_condition = is_ordered if as_lower_id else ~F.col("mutual") | is_ordered
    return score_pairs(
        _aggregate_pair_sums(
            candidate_ratings.join(user_ratings, "business_id").where(dedup_condition)
        ),
        rule,
    )


def collect_aligned_ratings(
    matrix: RatingMatrix, min_common_items: int = 3
) -> DataFrame:
    """For each pair with enough co-rated businesses, collect both users' ratings as arrays in `business_id` order."""
    indexed_ratings = F.transform(
        "shared", lambda entry: entry.withField("place", serial_number(entry.place))
    )
    pairs = collect_shared_ratings(
        SortedMatrix(matrix.ratings), min_common_items
    ).withColumn("shared", F.sort_array(indexed_ratings))
    return pairs.select(
        *USER_PAIR_KEY,
        F.size("shared").alias("common_rated_items"),
        F.col("shared.rating_1").alias("ratings_1"),
        F.col("shared.rating_2").alias("ratings_2"),
    )


def get_nearest_neighbors(similarity: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's `k` most similar users, with `rank` and the total `neighbor_count` before truncation."""
    edges = symmetrize_pairs(materialize(similarity), "user_id")
    counts = edges.groupBy("user_id").agg(F.count("*").alias("neighbor_count"))
    return top_k(
        edges, ["user_id"], [F.desc("similarity_score"), "neighbor_id"], k
    ).join(counts, "user_id")


def sweep_thresholds(
    matrix: RatingMatrix, common_items: Sequence[int], similarity_pcts: Sequence[int]
) -> DataFrame:
    """Count similar pairs and users with a neighbor for every threshold combination, using a single pair join."""
    threshold_grid = list(product(common_items, similarity_pcts))
    sums = _aggregate_pair_sums(shared_ratings(matrix, min(common_items)))
    degrees = (
        symmetrize_pairs(sums, "user_id")
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(NeighborRule(n, pct / 100).holds()).alias(
                    f"degree_{n}_{pct}"
                )
                for n, pct in threshold_grid
            )
        )
    )
    result_structs = [
        F.struct(
            F.lit(n).alias("min_common_items"),
            F.lit(pct).alias("min_similarity_pct"),
            F.shiftright(F.coalesce(F.sum(f"degree_{n}_{pct}"), F.lit(0)), 1).alias(
                "pairs"
            ),
            F.count_if(F.col(f"degree_{n}_{pct}") > 0).alias("users"),
        )
        for n, pct in threshold_grid
    ]
    return degrees.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _get_sum_columns() -> list[Column]:
    return [F.col("xy"), F.col("xx"), F.col("yy")]


def _aggregate_pair_sums(co_ratings: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(term).alias(name) for name, term in cosine_terms().items()]
    return normalize_pair_order(co_ratings.groupBy(*USER_PAIR_KEY).agg(*sum_exprs))
