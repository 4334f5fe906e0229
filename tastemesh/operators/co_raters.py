"""Compute each user's exact set of co-raters: the users who rated at least one of the same businesses.

User sets are stored as bitmaps, with one `word, bits` row per 64 users. Users who rate the same businesses get nearby
bit positions, which makes unions and intersections several times cheaper than on individual ids.

All raters of a hot (heavily rated) business are co-raters of each other, so even its bitmap is not copied per user.
Co-raters are split into a cohort (`crowd`), which is computed once for all users who share it, and the remainder.
A cohort is the union of a few *sources*, each either the raters of a hot business or a single outlier heavy user.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.joins import (
    with_match_flag,
    lookup_table,
    lookup_table_or_none,
    tiled_join,
    union_all,
)
from tastemesh.operators.matrix import RatingMatrix, approx_rater_count
from tastemesh.operators.ranking import take_top_n, add_row_number, top_k
from tastemesh.session import run_concurrently, materialize, materialize_with_metrics
from tastemesh.settings import HOT_KEY_THRESHOLD

# Sources beyond these limits are not dropped: their users are included in `CoRaters.others`.
_MAX_SOURCES_PER_COHORT = 16
_HEAVY_USER_SOURCES = 4
# Each heavy-user source can double the number of cohorts, so its rating count must exceed other users' by this factor.
_OUTLIER_USER_RATIO = 2

_SOURCE_BITMAP_COLUMNS = ["source", "size", "word", "bits"]


@dataclass(frozen=True)
class CoRaters:
    """Co-rater bitmaps. Each co-rater, including the user, appears exactly once: in the user's cohort or in `others`.

    crowds: `user_id, crowd`, the cohort assignments
    members: `crowd, word, bits`, the users in each cohort
    others: `user_id, word, bits`, the co-raters outside the user's cohort
    audiences: `business_id, word, bits`, the raters of each business
    prolific: `user_id, word, bits`, the bitmap positions of the heavy users, if there are any
    busiest: `user_id, business_id`, each user's most-rated hot business, if the users rated more than one in total
    links: the approximate number of user-rater co-occurrences at non-hot businesses
    """

    crowds: DataFrame
    members: DataFrame
    others: DataFrame
    audiences: DataFrame
    prolific: DataFrame | None
    busiest: DataFrame | None
    links: float


def co_raters(matrix: RatingMatrix, users: DataFrame) -> CoRaters:
    """Find the co-raters of the given distinct users."""
    business_index, heavy_users = run_concurrently(
        users.sparkSession, lambda: matrix.places, lambda: matrix.prolific_users
    )
    raters = matrix.ratings.join(business_index, "business_id").select(
        "user_id",
        "business_id",
        F.col("place").alias("source"),
        approx_rater_count("place").alias("size"),
    )
    is_hot = F.col("size") > HOT_KEY_THRESHOLD.of(users)
    hot_source = F.when(is_hot, F.col("source"))
    user_sources = raters.join(users, "user_id", "left_semi").drop("business_id")
    cooccurrence_sum = F.zeroifnull(F.sum(F.when(~is_hot, F.col("size"))))
    user_sources, has_multiple_hot_sources, cooccurrence_count = (
        materialize_with_metrics(
            user_sources, F.min(hot_source) < F.max(hot_source), cooccurrence_sum
        )
    )
    outlier_users = None if heavy_users is None else _find_outlier_users(heavy_users)

    def build_bitmaps() -> tuple[DataFrame, DataFrame, DataFrame]:
        positions = _assign_bitmap_positions(raters, heavy_users)
        raters_by_word = raters.join(positions, "user_id").groupBy(
            "business_id", "source", "size", "word"
        )
        bitmaps = materialize(raters_by_word.agg(F.bit_or("bits").alias("bits")))
        large_bitmaps = bitmaps.where(is_hot).select(_SOURCE_BITMAP_COLUMNS)
        large_bitmaps = (
            large_bitmaps
            if outlier_users is None
            else large_bitmaps.union(
                outlier_users.join(positions, "user_id").select(_SOURCE_BITMAP_COLUMNS)
            )
        )
        return positions, bitmaps, large_bitmaps

    (positions, business_bitmaps, large_source_bitmaps), assignments = run_concurrently(
        users.sparkSession,
        build_bitmaps,
        lambda: materialize(
            assign_cohorts(
                _find_large_sources(user_sources, raters, outlier_users),
                _MAX_SOURCES_PER_COHORT,
            )
        ),
    )
    cohort_sources = assignments.select("user_id", "crowd", F.inline("sources"))
    user_cohorts, cohort_bitmaps = run_concurrently(
        users.sparkSession,
        lambda: lookup_table(assignments.select("user_id", "crowd")),
        lambda: lookup_table(
            _union_source_bitmaps(
                cohort_sources.drop("user_id").distinct(), "crowd", large_source_bitmaps
            )
        ),
    )
    non_cohort_bits = F.col("bits").bitwiseAND(
        F.bitwise_not(F.coalesce("crowd_bits", F.lit(0)))
    )
    non_cohort_bitmaps = (
        _union_source_bitmaps(
            user_sources.join(cohort_sources, ["user_id", "source"], "left_anti"),
            "user_id",
            business_bitmaps,
        )
        .join(user_cohorts, "user_id", "left")
        .join(
            cohort_bitmaps.withColumnRenamed("bits", "crowd_bits"),
            ["crowd", "word"],
            "left",
        )
        .select("user_id", "word", non_cohort_bits.alias("bits"))
        .where(F.col("bits") != 0)
    )
    top_hot_businesses = (
        user_sources.where(is_hot)
        .groupBy("user_id")
        .agg(F.max("source").alias("place"))
        .join(business_index, "place")
    )
    return CoRaters(
        user_cohorts,
        cohort_bitmaps,
        non_cohort_bitmaps,
        business_bitmaps.select("business_id", "word", "bits"),
        (
            None
            if heavy_users is None
            else positions.join(heavy_users, "user_id", "left_semi")
        ),
        (
            top_hot_businesses.select("user_id", "business_id")
            if has_multiple_hot_sources
            else None
        ),
        cooccurrence_count,
    )


def count_co_raters(matrix: RatingMatrix, users: DataFrame) -> DataFrame:
    """Return exact `rated_businesses` and `co_raters` counts for each of the given distinct users."""
    users = lookup_table(users)
    co_rater_sets = co_raters(matrix, users)
    user_count = F.bit_count("bits")
    cohort_sizes = lookup_table(
        co_rater_sets.members.groupBy("crowd").agg(F.sum(user_count).alias("people"))
    )
    combined = union_all(
        users,
        matrix.ratings.join(users, "user_id", "left_semi").select(
            "user_id", "business_id"
        ),
        co_rater_sets.crowds.join(cohort_sizes, "crowd").drop("crowd"),
        co_rater_sets.others.select("user_id", user_count.alias("people")),
    )
    return combined.groupBy("user_id").agg(
        F.count("business_id").alias("rated_businesses"),
        F.coalesce(F.sum("people") - 1, F.lit(0)).alias("co_raters"),
    )


def _assign_bitmap_positions(
    raters: DataFrame, heavy_users: DataFrame | None
) -> DataFrame:
    """Assign each user one bit as `user_id, word, bits`, ordering users by their most popular non-hot business.

    Heavy users appear in many co-rater sets, so they get contiguous positions.
    """
    top_source = F.max(
        F.when(F.col("size") <= HOT_KEY_THRESHOLD.of(raters), F.col("source"))
    )
    heavy_user_ids = None if heavy_users is None else heavy_users.select("user_id")
    sort_keys = with_match_flag(
        raters.groupBy("user_id").agg(top_source.alias("haunt")),
        heavy_user_ids,
        "apart",
    )
    numbered = add_row_number(sort_keys, ["apart", "haunt", "user_id"], "seat")
    return numbered.selectExpr(
        "user_id", "seat div 64 AS word", "shiftleft(1L, int(seat % 64)) AS bits"
    )


def _find_outlier_users(heavy_users: DataFrame) -> DataFrame | None:
    """Return users with far more ratings than the rest as sources. Negative ids avoid collisions with businesses."""
    ranked = materialize(
        take_top_n(
            heavy_users, [F.desc("rating_count"), "user_id"], _HEAVY_USER_SOURCES + 1
        )
    )
    baseline_count = (
        ranked.where(F.col("rank") > _HEAVY_USER_SOURCES)
        .agg(F.zeroifnull(F.max("rating_count")))
        .first()[0]
    )
    outlier_users = ranked.where(
        F.col("rating_count") > _OUTLIER_USER_RATIO * baseline_count
    )
    return lookup_table_or_none(
        outlier_users.selectExpr("user_id", "-rank AS source", "rating_count AS size")
    )


def _find_large_sources(
    user_sources: DataFrame, raters: DataFrame, outlier_users: DataFrame | None
) -> DataFrame:
    """Return `user_id, source, size` for the hot businesses each user rated and the outliers among their co-raters."""
    hot_sources = user_sources.where(F.col("size") > HOT_KEY_THRESHOLD.of(user_sources))
    if outlier_users is None:
        return hot_sources
    outlier_businesses = (
        raters.select("user_id", F.col("source").alias("haunt"))
        .join(outlier_users, "user_id")
        .drop("user_id")
    )
    outlier_sources = (
        user_sources.select("user_id", F.col("source").alias("haunt"))
        .join(outlier_businesses, "haunt")
        .drop("haunt")
    )
    return hot_sources.unionByName(outlier_sources.distinct())


def assign_cohorts(large_sources: DataFrame, max_sources: int) -> DataFrame:
    """Return `user_id, crowd, sources`, using the longest cost-effective prefix of each user's largest sources.

    A cohort costs the sum of its source sizes once, and saves the size of its last source for each user who shares it.
    It is cost-effective if the savings cover the cost.
    """
    top_sources = top_k(
        large_sources, ["user_id"], [F.desc("size"), F.desc("source")], max_sources
    )
    prefixes = materialize(
        top_sources.groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "source")), asc=False).alias(
                "sources"
            )
        )
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.size("sources"))))
        .withColumn("sources", F.slice("sources", 1, F.col("length")))
        .withColumn("crowd", F.to_json("sources.source"))
    )
    cost = F.aggregate("sources.size", F.lit(0.0), lambda acc, size: acc + size)
    savings = F.col("count") * F.element_at("sources.size", -1)
    eligible_cohorts = (
        prefixes.groupBy("crowd", "sources")
        .count()
        .where(savings >= cost)
        .select("crowd")
    )
    longest_prefixes = top_k(
        prefixes.join(eligible_cohorts, "crowd"), ["user_id"], [F.desc("length")], 1
    )
    return longest_prefixes.select("user_id", "crowd", "sources")


def _union_source_bitmaps(
    sources: DataFrame, group_col: str, source_bitmaps: DataFrame
) -> DataFrame:
    """Combine each group's source bitmaps with bitwise OR, returning `<group_col>, word, bits`."""
    left = sources.select("source", "size", F.col(group_col).alias("member"))
    right = source_bitmaps.select(_SOURCE_BITMAP_COLUMNS).withColumnRenamed(
        "word", "member"
    )
    return (
        tiled_join(left, right, ["source"], "member", F.col("size"))
        .groupBy(F.col("a.member").alias(group_col), F.col("b.member").alias("word"))
        .agg(F.bit_or("bits").alias("bits"))
    )
