"""Compute the changes that an incoming batch makes to a stored table.

The stored table is first filtered to the batch's keys, so a small batch scans a large table but never shuffles it.
The batch is read twice and should be prepared with `lookup_table`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.joins import with_match_flag


def filter_new_rows(
    stored: DataFrame, incoming: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the incoming rows whose key is not already stored. `incoming` must be unique by key."""
    return incoming.join(
        stored.join(incoming, key_cols, "left_semi"), key_cols, "left_anti"
    )


def select_rows_to_upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key_cols: list[str],
    tracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming rows to upsert, with the stored value of each tracked column as `previous_<column>`.

    `incoming` must be unique by key. A row is skipped only if the stored row has the same `delivery` and an equal or
    higher `seq`. Duplicate and out-of-order rows are therefore no-ops, while a new delivery always overwrites.
    """
    stored_cols = ["delivery", "seq", *tracked_cols]
    previous = stored.join(incoming, key_cols, "left_semi").select(
        *key_cols, *(F.col(c).alias(f"previous_{c}") for c in stored_cols)
    )
    is_stale = F.col("previous_delivery").eqNullSafe(F.col("delivery")) & (
        F.col("previous_seq") >= F.col("seq")
    )
    return (
        incoming.join(previous, key_cols, "left")
        .where(~is_stale)
        .drop("previous_delivery", "previous_seq")
    )


def with_change_type(
    after: DataFrame, before: DataFrame, written: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Label each row of a merged table with its `change`: inserted, overwritten or kept."""
    flagged = with_match_flag(
        with_match_flag(after, before.select(key_cols), "_stored"),
        written.select(key_cols),
        "_written",
    )
    change_type = (
        F.when(~F.col("_written"), "kept")
        .when(F.col("_stored"), "overwritten")
        .otherwise("inserted")
    )
    return flagged.select(*after.columns, change_type.alias("change"))


def diff_scores(before: DataFrame, after: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return `old_score, new_score, change` for the pairs that were added, removed or rescored."""
    old = before.select(*key_cols, F.col("similarity_score").alias("old_score"))
    new = after.select(*key_cols, F.col("similarity_score").alias("new_score"))
    change_type = (
        F.when(F.isnull("old_score"), "added")
        .when(F.isnull("new_score"), "removed")
        .otherwise("rescored")
    )
    changed = old.join(new, key_cols, "full").where(
        ~F.col("old_score").eqNullSafe(F.col("new_score"))
    )
    return changed.withColumn("change", change_type)
