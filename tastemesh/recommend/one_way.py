"""Business-based scores for directed similarity: from more categories to fewer, then from lower id to higher.

With businesses sorted in that order, a rated business contributes only to the similar businesses after it. Within a
block, a user's score is therefore constant between two consecutive rated businesses. Each such segment is treated as
a time interval, and only its top members, and the top entries of each shared list within it, are evaluated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.business_similarity import SimilarityBlocks
from tastemesh.operators.joins import lookup_table, union_all
from tastemesh.operators.periods import (
    point_in_time_join,
    join_top_events,
    period,
    running_sums,
)
from tastemesh.operators.prepare import filter_by_keys
from tastemesh.operators.ranking import add_row_number
from tastemesh.recommend.demand import CANDIDATE_KEY, LIST_KEY, REQUEST_KEY, Demand
from tastemesh.recommend.item_based import (
    weighted_rating_delta,
    filter_pairs_by_history,
    weighted_rating,
)
from tastemesh.recommend.product import Bonus
from tastemesh.recommend.scores import Scores, SharedLists
from tastemesh.schemas import RATING_KEY
from tastemesh.session import run_concurrently, materialize


def compute_one_way_sums(
    demand: Demand, user_scores: Scores, mean_ratings: DataFrame
) -> tuple[DataFrame, Scores, list[DataFrame]]:
    """Return `user_id, business_id, units` for unseen businesses that can reach the top k once `user_scores` is added.

    `user_scores` must already be materialized. Also returns those scores with their matrix product evaluated, and the
    entries of their shared lists that can reach the top k. Users without a neighbour are excluded, since they have no
    user-based score. `mean_ratings` breaks ties by `avg_rating`.
    """
    category_counts = demand.dataset.memberships.groupBy("business_id").count()
    links, positions, history = run_concurrently(
        demand.spark,
        lambda: demand.dataset.business_links,
        lambda: lookup_table(
            add_row_number(
                category_counts, [F.desc("count"), "business_id"], "moment"
            ).drop("count")
        ),
        lambda: materialize(
            filter_by_keys(
                demand.history, demand.neighbors.select("user_id").distinct()
            )
        ),
    )
    forward_pairs = (
        filter_pairs_by_history(links, history)
        .join(positions, "business_id")
        .join(positions.toDF("neighbor_id", "neighbor_moment"), "neighbor_id")
        .where(F.col("neighbor_moment") < F.col("moment"))
    )
    rated_pairs = history.withColumnRenamed("business_id", "neighbor_id").join(
        forward_pairs, "neighbor_id"
    )
    sums = rated_pairs.groupBy(*RATING_KEY).agg(
        F.sum(weighted_rating_delta()).alias("units")
    )
    sums = materialize(sums.join(history, RATING_KEY, "left_anti"))
    if not links.blocks:
        user_scores = user_scores.multiplied(
            demand, mean_ratings, demand.as_candidates(sums)
        )
        combined_scores = user_scores + Scores(demand.as_candidates(sums))
        return sums, user_scores, combined_scores.heads(demand, mean_ratings)

    segments = _ScoreSegments(
        links.blocks, positions.join(mean_ratings, "business_id"), history
    )
    if user_scores.product:
        user_scores = user_scores.multiplied(
            demand, mean_ratings, demand.as_candidates(sums), bonus=segments.bonus()
        )
    # Treat seen businesses like those with a negative score: both can drop out of a segment's top k.
    pinned = union_all(
        sums,
        user_scores.own.select(sums.columns),
        history.withColumn("units", F.lit(-1)),
    )
    demoted = pinned.where(F.col("units") < 0).select(RATING_KEY)
    depth = (F.max("depth") + F.count("business_id")).alias("depth")
    depths = lookup_table(
        union_all(demand.wishes, demoted).groupBy("user_id").agg(depth)
    )

    top_entries = [
        materialize(segments.heads_of(lists, depths)) for lists in user_scores.shared
    ]
    block_sums = segments.sums(union_all(pinned, *top_entries), depths)
    sums = (
        sums.unionByName(block_sums)
        .groupBy(*RATING_KEY)
        .agg(F.sum("units").alias("units"))
    )
    return (
        materialize(sums.join(history, RATING_KEY, "left_anti")),
        user_scores,
        top_entries,
    )


class _ScoreSegments:
    """Ranges of the business ordering over which a user's block score is constant.

    `line` gives each business's position in the ordering as `moment`. `depths` gives the number of top businesses to
    read from each segment, per user.
    """

    def __init__(self, blocks: SimilarityBlocks, line: DataFrame, history: DataFrame):
        self._line = line
        self._tie_break = [F.desc("avg_rating"), "business_id"]
        self._members = materialize(
            blocks.members.join(blocks.links, "shape", "left_semi").join(
                line, "business_id"
            )
        )
        rated_members = history.join(
            self._members.withColumnRenamed("shape", "neighbor_shape"), "business_id"
        )
        self._steps = rated_members.join(blocks.links, "neighbor_shape").withColumns(
            period(F.col("moment") + 1, F.lit(None))
        )

    def bonus(self) -> Bonus:
        """Return the block scores as a `Bonus`. Each shape gets its own range of marks, offset by its first position."""
        stride = (self._members.agg(F.max("moment")).first()[0] or 0) + 1
        offsets = lookup_table(
            self._members.groupBy("shape").agg(
                (F.min("moment") * stride).alias("origin")
            )
        )
        marks = self._members.join(offsets, "shape").selectExpr(
            "business_id", "origin + moment AS mark"
        )
        increments = self._steps.join(offsets, "shape").withColumn(
            "units", weighted_rating()
        )
        spans = increments.selectExpr(
            "user_id", "origin + since AS since", f"origin + {stride} AS until", "units"
        )
        return Bonus.by_span(marks, spans)

    def sums(self, required_pairs: DataFrame, depths: DataFrame) -> DataFrame:
        """Return the block scores for `required_pairs` and for the top businesses in each segment."""
        segments = materialize(
            running_sums(
                self._steps, ["user_id", "shape"], {"units": weighted_rating()}
            )
        )
        top_members = join_top_events(
            segments.join(depths, "user_id"), self._members, ["shape"], self._tie_break
        )
        candidates = (
            union_all(required_pairs, top_members)
            .select(RATING_KEY)
            .distinct()
            .join(self._members, "business_id")
        )
        return point_in_time_join(candidates, segments, ["user_id", "shape"]).select(
            *RATING_KEY, "units"
        )

    def heads_of(self, lists: SharedLists, depths: DataFrame) -> DataFrame:
        """Return each follower's top list entries per segment, including segments without a block score."""
        shapes = self._members.select("business_id", "shape")
        positioned_entries = lists.entries.join(self._line, "business_id").join(
            shapes, "business_id", "left"
        )
        entries = materialize(positioned_entries.fillna({"shape": ""}))
        partition_key = [*REQUEST_KEY, "list_id", "shape"]
        follower_shapes = lists.followers.join(
            lookup_table(entries.select(*LIST_KEY, "shape").distinct()), LIST_KEY
        ).select(partition_key)
        boundaries = follower_shapes.join(
            self._steps.select("user_id", "shape", "since", "until"),
            ["user_id", "shape"],
        )
        full_ranges = follower_shapes.withColumns(period(F.lit(1), F.lit(None)))
        segments = running_sums(
            full_ranges.unionByName(boundaries), partition_key, {"steps": F.lit(1)}
        )
        segment_depths = materialize(segments.join(depths, "user_id"))
        return join_top_events(
            segment_depths, entries, [*LIST_KEY, "shape"], self._tie_break, lists.rank
        ).select(CANDIDATE_KEY)
