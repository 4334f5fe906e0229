"""Shared candidate lists for users whose neighbors include heavy users.

A user's *neighbor group* is the set of heavy users among their neighbors. All users with the same group subscribe to
one list of the businesses its members rated. Subscribers weight the members differently, so no single sort order
applies to all of them. Two properties bound an entry's rank for every subscriber, and thus how much of the list has
to be read:

- Businesses with the same rating *pattern* have the same score and differ only by tie-breakers.
- If a user's largest weight is at most `spread` times the smallest, each pattern's score lies between two bounds, and
  an entry ranks below all entries whose lower bound exceeds its upper bound.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions.scores import to_fixed_point
from tastemesh.operators.co_raters import assign_cohorts
from tastemesh.operators.joins import lookup_table
from tastemesh.operators.ranking import Order, top_k
from tastemesh.recommend.demand import LIST_KEY
from tastemesh.session import materialize

# Heavy users beyond this limit are not dropped: their ratings are scored individually, like any other neighbor's.
_MAX_NEIGHBOR_GROUP_SIZE = 32
# Spreads are rounded up to a multiple of 1 / _SPREAD_STEPS to limit the number of lists per group.
_SPREAD_STEPS = 4
# Bounds are relative to a baseline where every member gives this rating. Any value is correct; the usual maximum
# rating gives the tightest bounds.
_MAX_RATING = 5


def select_group_links(
    user_edges: DataFrame,
    heavy_users: DataFrame,
    max_group_size: int = _MAX_NEIGHBOR_GROUP_SIZE,
) -> DataFrame:
    """Return a `user_id, neighbor_id` lookup table of the positive edges to heavy users that are worth sharing."""
    positive_edges = user_edges.where(F.col("similarity_score") > 0).select(
        "user_id", F.col("neighbor_id").alias("source")
    )
    cohorts = assign_cohorts(
        positive_edges.join(heavy_users.toDF("source", "size"), "source").distinct(),
        max_group_size,
    )
    return lookup_table(
        cohorts.select("user_id", F.explode("sources.source").alias("neighbor_id"))
    )


def build_neighbor_groups(
    user_edges: DataFrame, subscriber_keys: list[str]
) -> DataFrame:
    """Aggregate each subscriber's edges into `list_id, members, weights, spread`."""
    neighbors = F.sort_array(
        F.collect_list(
            F.struct(
                "neighbor_id", to_fixed_point(F.col("similarity_score")).alias("weight")
            )
        )
    )
    groups = user_edges.groupBy(*subscriber_keys).agg(
        neighbors["neighbor_id"].alias("members"), neighbors["weight"].alias("weights")
    )
    spread = (
        F.ceil(_SPREAD_STEPS * F.array_max("weights") / F.array_min("weights"))
        / _SPREAD_STEPS
    )
    return groups.withColumn("spread", spread).withColumn(
        "list_id", F.md5(F.to_json(F.struct("members", "spread")))
    )


def build_group_entries(
    subscribers: DataFrame, item_edges: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate `neighbor_id, category, business_id, rating` item edges into one row per subscribed list and business.

    Each row has the rating `pattern`, its upper and lower score bounds `best` and `worst`, and `extra_aggs`. `worst` is
    null if any rating is negative.
    """
    members = subscribers.select(*LIST_KEY, "spread", "members").distinct()
    members = members.select(
        *LIST_KEY, "spread", F.size("members").alias("seats"), F.posexplode("members")
    )
    rating = F.greatest(F.col("rating").cast("long"), F.lit(0))
    spread = F.col("spread")
    gain = F.sum(F.greatest(rating - _MAX_RATING, F.lit(0)))
    loss = _MAX_RATING * F.col("seats") - F.sum(F.least(rating, F.lit(_MAX_RATING)))
    return (
        item_edges.join(
            lookup_table(members.withColumnRenamed("col", "neighbor_id")),
            ["neighbor_id", "category"],
        )
        .groupBy(*LIST_KEY, "business_id", "spread", "seats")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col("pos").alias("seat"), "rating"))
            ).alias("pattern"),
            (spread * gain - loss).alias("best"),
            F.when(F.min("rating") >= 0, gain - spread * loss).alias("worst"),
            *extra_aggs,
        )
        .drop("spread", "seats")
    )


def get_group_terms() -> dict[str, Column]:
    """Return an entry's contribution to a subscriber's candidate: `get_rating_terms` summed over its pattern."""
    zero = F.lit(0).cast("long")
    weighted_sum = F.aggregate(
        "pattern", zero, lambda acc, x: acc + x.rating * F.col("weights")[x.seat]
    )
    rating_sum = F.aggregate("pattern.rating", zero, lambda acc, rating: acc + rating)
    return {
        "units": weighted_sum,
        "user_units": weighted_sum,
        "neighbor_count": F.array_size("pattern"),
        "rating_sum": rating_sum,
    }


def best_possible_ranks(
    entries: DataFrame, keys: list[str], tie_break: Order, k: int
) -> DataFrame:
    """Like `top_k`, but `rank` is a lower bound across all subscribers. Entries with the same key may share a rank."""
    return add_dominating_count_to_rank(
        top_k(entries, [*keys, "pattern"], tie_break, k), keys
    )


def add_dominating_count_to_rank(
    ranked_in_pattern: DataFrame, keys: list[str]
) -> DataFrame:
    """Add to each entry's `rank` the number of entries with the same key whose `worst` exceeds its `best`."""
    entries = materialize(ranked_in_pattern)
    bounds = entries.unpivot(keys, ["best", "worst"], "side", "bound").where(
        F.isnotnull("bound")
    )
    bound_counts = bounds.groupBy(*keys, "bound").agg(
        F.count_if(F.col("side") == "worst").alias("entries")
    )
    higher_bounds_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("bound"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dominating_counts = bound_counts.select(
        *keys,
        F.col("bound").alias("best"),
        F.sum("entries").over(higher_bounds_window).alias("ahead"),
    )
    return (
        entries.join(dominating_counts, [*keys, "best"])
        .withColumn("rank", F.col("rank") + F.zeroifnull("ahead"))
        .drop("ahead")
    )
