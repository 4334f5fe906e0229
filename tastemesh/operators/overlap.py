"""Find user pairs with several co-rated businesses, without self-joining all raters of each business.

Businesses are ordered from least to most rated. Two users who share `t` businesses share at least one that is not
among the `t - 1` most rated of either user (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). Users are
therefore joined only on their rarer businesses. The most popular ones are never a join key but count in every result.

A regular user's history is short and is carried as an array column. Each pair is verified inside the join and kept
only at its rarest shared business, so rejected candidates are never shuffled. A heavy user's history (see
`RatingMatrix.prolific_users`) stays in rows, and their overlaps are computed with joins alone.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.joins import (
    with_match_flag,
    lookup_table,
    unique_pair_condition,
    tiled_join,
    union_all,
)
from tastemesh.operators.matrix import RatingMatrix, approx_rater_count
from tastemesh.operators.ranking import top_k
from tastemesh.schemas import USER_PAIR_KEY
from tastemesh.session import run_concurrently, materialize

# Spark interprets higher-order array functions but generates code for an unrolled sum. Few pairs share more
# businesses than this.
_MAX_PLAIN_TERMS = 6


def shared_ratings(
    matrix: RatingMatrix, min_common: int, focus_users: DataFrame | None = None
) -> DataFrame:
    """Return one `user_id_1, user_id_2, place, rating_1, rating_2` row per user pair and co-rated business.

    Every pair with at least `min_common` common businesses is returned in full; some with fewer may be too. Each pair
    appears in one direction only: the lower id first or, given `focus_users` (distinct user ids), one of those users.
    """
    regular_pairs, heavy_rows = _find_overlaps(matrix, min_common, focus_users)
    regular_rows = regular_pairs.withColumn("shared_place", F.explode("common")).select(
        *_user_pair_columns(), *_shared_rating_columns(F.col("shared_place"))
    )
    return regular_rows if heavy_rows is None else regular_rows.unionByName(heavy_rows)


def collect_shared_ratings(matrix: RatingMatrix, min_common: int) -> DataFrame:
    """Collect the `shared_ratings` of each pair with at least `min_common` businesses into the array `shared`."""
    regular_pairs, heavy_rows = _find_overlaps(matrix, min_common, None)
    regular_arrays = regular_pairs.select(
        *_user_pair_columns(), _shared_rating_structs(F.col("common")).alias("shared")
    )
    if heavy_rows is None:
        return regular_arrays
    heavy_arrays = heavy_rows.groupBy(*USER_PAIR_KEY).agg(
        F.collect_list(F.struct("place", "rating_1", "rating_2")).alias("shared")
    )
    return regular_arrays.unionByName(
        heavy_arrays.where(F.size("shared") >= min_common)
    )


def sum_shared_ratings(
    matrix: RatingMatrix,
    min_common: int,
    focus_users: DataFrame | None,
    build_terms: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Sum each term of `build_terms(rating_1, rating_2)` as a double, per user pair in `shared_ratings`.

    Pairs of regular users are summed in the join stage, so they are neither shuffled nor buffered in task memory.
    """

    def add_terms(acc: Column, rating_pair: Column) -> Column:
        increments = build_terms(rating_pair.rating_1, rating_pair.rating_2)
        return F.struct(
            *(
                (acc[name] + F.coalesce(increment, F.lit(0))).alias(name)
                for name, increment in increments.items()
            )
        )

    def get_term(index: int, name: str) -> Column:
        rating_pair = F.col(f"rated_{index}")
        return F.zeroifnull(
            F.when(
                rating_pair.isNotNull(),
                build_terms(rating_pair.rating_1, rating_pair.rating_2)[name],
            )
        )

    regular_pairs, heavy_rows = _find_overlaps(matrix, min_common, focus_users)
    row_terms = build_terms(F.col("rating_1"), F.col("rating_2"))
    zeros = F.struct(*(F.lit(0.0).alias(name) for name in row_terms))
    common_count = F.size("common")
    unrolled_indices = range(_MAX_PLAIN_TERMS)
    tail_sums = F.aggregate(
        _shared_rating_structs(F.slice("common", _MAX_PLAIN_TERMS + 1, common_count)),
        zeros,
        add_terms,
    )
    unrolled = regular_pairs.select(
        *_user_pair_columns(),
        *(
            F.when(
                common_count > i, F.struct(*_shared_rating_columns(F.col("common")[i]))
            ).alias(f"rated_{i}")
            for i in unrolled_indices
        ),
        F.when(common_count > _MAX_PLAIN_TERMS, tail_sums)
        .otherwise(zeros)
        .alias("rest"),
    )
    totals = F.struct(
        *(
            sum(
                (get_term(i, name) for i in unrolled_indices), F.col("rest")[name]
            ).alias(name)
            for name in row_terms
        )
    )
    regular_sums = unrolled.withColumn("totals", totals).select(
        *USER_PAIR_KEY, F.inline(F.array("totals"))
    )
    if heavy_rows is None:
        return regular_sums
    sum_exprs = (
        F.zeroifnull(F.sum(term.cast("double"))).alias(name)
        for name, term in row_terms.items()
    )
    return regular_sums.unionByName(heavy_rows.groupBy(*USER_PAIR_KEY).agg(*sum_exprs))


def _find_overlaps(
    matrix: RatingMatrix, min_common: int, focus_users: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the regular-user pairs with their `common` places, and the `shared_ratings` of pairs with a heavy user.

    The second result is None if there are no heavy users.
    """
    if min_common < 1:
        raise ValueError("users must be asked to share at least one business")
    places, heavy_users = run_concurrently(
        matrix.ratings.sparkSession,
        lambda: matrix.places,
        lambda: matrix.prolific_users,
    )

    def get_ratings(users: DataFrame | None, how: str = "left_semi") -> DataFrame:
        ratings = (
            matrix.ratings
            if users is None
            else matrix.ratings.join(users, "user_id", how)
        )
        return ratings.join(places, "business_id").select("user_id", "place", "rating")

    regular_index = _build_prefix_index(
        get_ratings(heavy_users, "left_anti"), min_common, focus_users
    )
    regular_pairs = _find_regular_user_overlaps(regular_index, min_common)
    if heavy_users is None:
        return regular_pairs, None
    return regular_pairs, _find_heavy_user_overlaps(
        _build_heavy_user_index(get_ratings(heavy_users), min_common, focus_users),
        regular_index,
        get_ratings,
    )


def _build_prefix_index(
    ratings: DataFrame, min_common: int, focus_users: DataFrame | None
) -> DataFrame:
    """Return one row per user and `place` in their prefix, with the user's history in array columns.

    `places` and `ratings` start at the row's place, and `rarer` holds the places before it. `busier` counts the places
    after it, and `signature` sets one bit for each of them. `busiest` holds the places excluded from the prefix.
    """
    history_length = F.size("places")
    prefix_length = history_length - (min_common - 1)
    prefix_positions = F.sequence(F.lit(1), prefix_length)
    histories = (
        ratings.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "rating"))).alias("history"))
        .where(F.size("history") >= min_common)
        .select(
            "user_id",
            F.col("history.place").alias("places"),
            F.col("history.rating").alias("ratings"),
        )
        .withColumn(
            "signatures",
            F.transform(
                prefix_positions,
                lambda pos: _bitmap_signature(
                    F.slice("places", pos + 1, history_length)
                ),
            ),
        )
    )
    if focus_users is None:
        # A constant flag filters nothing, so both sides of the self-join reuse one shuffle.
        histories = with_match_flag(materialize(histories), None, "in_focus")
    else:
        histories = materialize(with_match_flag(histories, focus_users, "in_focus"))
    suffixes = {
        name: F.slice(name, F.col("position") + 1, history_length)
        for name in ("places", "ratings")
    }
    return (
        histories.withColumn(
            "busiest", F.slice("places", prefix_length + 1, min_common - 1)
        )
        .select("*", F.posexplode("signatures").alias("position", "signature"))
        .withColumns(
            {
                "place": F.col("places")[F.col("position")],
                "busier": history_length - F.col("position") - 1,
            }
        )
        .withColumns({"rarer": F.slice("places", 1, F.col("position")), **suffixes})
        .drop("signatures", "position")
    )


def _bitmap_signature(places: Column) -> Column:
    """Hash an array of places into a 64-bit bitmap. Spark takes the shift distance modulo 64."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    return F.aggregate(
        places,
        zero,
        lambda acc, place: acc.bitwiseOR(
            F.call_function("shiftleft", one, F.hash(place))
        ),
    )


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap of two index rows from the join key on, far cheaper than intersecting them.

    A shared place sets the same bit in both signatures, and goes uncounted only if it has a hash collision in both.
    """
    collisions = (
        F.col(f"{side}.busier") - F.bit_count(f"{side}.signature") for side in "ab"
    )
    return (
        1
        + F.bit_count(F.col("a.signature").bitwiseAND(F.col("b.signature")))
        + F.least(*collisions)
    )


def _build_heavy_user_index(
    ratings: DataFrame, min_common: int, focus_users: DataFrame | None
) -> DataFrame:
    """Like `_build_prefix_index`, but each row holds a single rating instead of the user's history."""
    most_popular = top_k(ratings, ["user_id"], [F.desc("place")], min_common)
    excluded_places = most_popular.groupBy("user_id").agg(
        F.collect_list(F.when(F.col("rank") < min_common, F.col("place"))).alias(
            "busiest"
        )
    )
    joined = ratings.join(
        lookup_table(with_match_flag(excluded_places, focus_users, "in_focus")),
        "user_id",
    )
    return materialize(joined.where(~F.array_contains("busiest", F.col("place"))))


def _join_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    matches = tiled_join(
        left.where("in_focus"), right, ["place"], "user_id", approx_rater_count("place")
    )
    return matches.where(unique_pair_condition("user_id"))


def _user_pair_columns() -> list[Column]:
    return [
        F.col("a.user_id").alias("user_id_1"),
        F.col("b.user_id").alias("user_id_2"),
    ]


def _shared_rating_columns(place: Column) -> list[Column]:
    def get_rating(side: str) -> Column:
        return F.col(f"{side}.ratings")[F.array_position(f"{side}.places", place) - 1]

    return [
        place.alias("place"),
        get_rating("a").alias("rating_1"),
        get_rating("b").alias("rating_2"),
    ]


def _shared_rating_structs(places: Column) -> Column:
    return F.transform(places, lambda place: F.struct(*_shared_rating_columns(place)))


def _find_regular_user_overlaps(regular_index: DataFrame, min_common: int) -> DataFrame:
    return (
        _join_candidate_pairs(regular_index, regular_index)
        .where(_overlap_upper_bound() >= min_common)
        # Exploding a one-element array keeps the optimizer from repeating the intersection in each predicate.
        .withColumn(
            "common", F.explode(F.array(F.array_intersect("a.places", "b.places")))
        )
        .where(
            F.when(
                F.size("common") >= min_common, ~F.arrays_overlap("a.rarer", "b.rarer")
            )
        )
    )


def _find_heavy_user_overlaps(
    heavy_index: DataFrame,
    regular_index: DataFrame,
    get_ratings: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join pairs with a heavy user on their prefixes, then look up the few popular places that either prefix excludes."""
    rating = F.col("ratings")[F.array_position("places", F.col("place")) - 1]
    heavy_places = lookup_table(heavy_index.select("place").distinct())
    regular_rows = (
        regular_index.join(heavy_places, "place", "left_semi")
        .withColumn("rating", rating)
        .select(heavy_index.columns)
    )

    def join_prefixes(left: DataFrame, right: DataFrame) -> DataFrame:
        return _join_candidate_pairs(left, right).select(
            *_user_pair_columns(),
            "a.place",
            F.col("a.rating").alias("rating_1"),
            F.col("b.rating").alias("rating_2"),
            F.array_union("a.busiest", "b.busiest").alias("left_out"),
        )

    prefix_matches = materialize(
        union_all(
            join_prefixes(heavy_index, union_all(heavy_index, regular_rows)),
            join_prefixes(regular_rows, heavy_index),
        )
    )
    candidate_ratings = get_ratings(
        lookup_table(
            prefix_matches.select(
                F.explode(F.array(*USER_PAIR_KEY)).alias("user_id")
            ).distinct()
        )
    )
    suffix_matches = (
        prefix_matches.select("user_id_1", "user_id_2", "left_out")
        .distinct()
        .select("user_id_1", "user_id_2", F.explode("left_out").alias("place"))
        .join(
            candidate_ratings.toDF("user_id_1", "place", "rating_1"),
            ["user_id_1", "place"],
        )
        .join(
            candidate_ratings.toDF("user_id_2", "place", "rating_2"),
            ["user_id_2", "place"],
        )
    )
    return prefix_matches.drop("left_out").unionByName(suffix_matches)
