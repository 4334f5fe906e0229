"""Row numbering and top-k operators that avoid sorting an entire group in a single task.

Every `order` argument must define a total ordering within each key, or the result is nondeterministic.
"""

from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.operators.joins import broadcast_if_small, lookup_table
from tastemesh.session import materialize
from tastemesh.settings import WINDOW_GROUP_LIMIT_THRESHOLD, get_shuffle_partition_count

Order = Sequence[Column | str]
# A function that, like `top_k`, assigns a `rank` to at least the first k rows per key.
Ranker = Callable[[DataFrame, list[str], Order, int], DataFrame]

# `orderBy().limit(n)` sends the top n rows of every partition to a single task.
_MAX_ROWS_PER_TASK = 2_000_000


def renumber_consecutively(
    materialized_df: DataFrame, segment_cols: list[str], name: str
) -> DataFrame:
    """Renumber materialized rows from 1. Column `name` must already be consecutive within each segment.

    `segment_cols` identify and order segments of consecutive rows, such as partitions or file splits. Only one row
    per segment is collected to the driver, which already holds that much metadata to plan the scan.
    """
    segments = (
        materialized_df.groupBy(*segment_cols)
        .agg(F.max(name).alias("_last"), F.count("*").alias("_rows"))
        .toArrow()
    )
    segments = segments.sort_by([(column, "ascending") for column in segment_cols])
    offsets = pc.subtract(pc.cumulative_sum(segments["_rows"]), segments["_last"])
    offsets_df = materialized_df.sparkSession.createDataFrame(
        segments.select(segment_cols).append_column("_shift", offsets)
    )
    joined = materialized_df.join(
        broadcast_if_small(offsets_df, segments.nbytes), segment_cols
    )
    return joined.withColumn(name, F.col(name) + F.col("_shift")).drop("_shift")


def add_row_number(frame: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a global 1-based row number in the given order, using a distributed sort."""
    position_cols = {
        "_range": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    return renumber_consecutively(
        materialize(frame.orderBy(*order).withColumns(position_cols)), ["_range"], name
    ).drop("_range")


def add_row_number_per_key(
    frame: DataFrame, keys: list[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number per non-null key, using one distributed sort that spreads skewed keys across tasks."""
    numbered = add_row_number(frame, [*keys, *order], name)
    offsets = lookup_table(
        numbered.groupBy(*keys).agg((F.min(name) - 1).alias("_before"))
    )
    return (
        numbered.join(offsets, keys)
        .withColumn(name, F.col(name) - F.col("_before"))
        .drop("_before")
    )


def take_top_n(frame: DataFrame, order: Order, n: int, name: str = "rank") -> DataFrame:
    """Return the top `n` rows of the DataFrame, ranked from 1."""
    if n * get_shuffle_partition_count(frame) <= _MAX_ROWS_PER_TASK:
        return (
            frame.orderBy(*order)
            .limit(n)
            .withColumn(name, F.row_number().over(Window.orderBy(*order)))
        )
    return _truncate_to_rank(add_row_number(frame, order, name), name, n)


def top_k(
    frame: DataFrame, keys: list[str], order: Order, k: int, name: str = "rank"
) -> DataFrame:
    """Return the top `k` rows per non-null key, ranked from 1.

    Uses a window only when Spark's window group limit applies, so each task keeps `k` rows per key before the shuffle.
    """
    if k <= WINDOW_GROUP_LIMIT_THRESHOLD.of(frame):
        return _truncate_to_rank(
            frame.withColumn(
                name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            ),
            name,
            k,
        )
    return _truncate_to_rank(add_row_number_per_key(frame, keys, order, name), name, k)


def top_k_variable_depth(
    frame: DataFrame, keys: list[str], order: Order, depths: DataFrame, max_depth: int
) -> DataFrame:
    """Like `top_k`, but keep at least each key's `depth` rows. `max_depth` is the largest `depth` in `depths`.

    Only keys whose depth exceeds the window group limit are fully sorted, so one outlier does not slow down the rest.
    """
    limit = WINDOW_GROUP_LIMIT_THRESHOLD.of(frame)
    if max_depth <= limit:
        return top_k(frame, keys, order, max_depth)
    keys_over_limit = lookup_table(depths.where(F.col("depth") > limit).select(keys))
    ranked_within_limit = top_k(
        frame.join(keys_over_limit, keys, "left_anti"), keys, order, limit
    )
    return ranked_within_limit.unionByName(
        top_k(frame.join(keys_over_limit, keys, "left_semi"), keys, order, max_depth)
    )


def join_top_ranked(
    requests: DataFrame, ranked: DataFrame, keys: list[str], limit_col: str = "depth"
) -> DataFrame:
    """Join each request to the `ranked` rows with the same key and a `rank` up to `limit_col`. The join is null-safe.

    Ranks are bucketed into tiers by hex digit count and the tier is added to the join key, so a request for a few
    rows does not scan a long list computed for another request.
    """
    requests = requests.where(F.col(limit_col) > 0)
    tiered_requests = requests.withColumn(
        "_tier", F.explode(F.sequence(F.lit(1), F.length(F.hex(limit_col))))
    )
    key_aliases = {key: f"_list_{key}" for key in (*keys, "_tier")}
    tiered_ranks = ranked.withColumn(
        "_tier", F.length(F.hex("rank"))
    ).withColumnsRenamed(key_aliases)
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return tiered_requests.join(
        tiered_ranks, [*key_conditions, F.col("rank") <= F.col(limit_col)]
    ).drop("_tier", limit_col, *key_aliases.values())


def _truncate_to_rank(numbered: DataFrame, name: str, max_rank: int) -> DataFrame:
    return numbered.where(F.col(name) <= max_rank).withColumn(
        name, F.col(name).cast("int")
    )
