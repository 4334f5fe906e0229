"""Transform raw metadata records and rating rows into businesses, memberships, users and ratings.

Raw rows carry `seq`, their position in the source. Keys are deduplicated with `max_by` and `min_by`, which are
partially aggregated before the shuffle, so even a key with millions of duplicates causes no skew.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import (
    event_time,
    missing_to_zero,
    whole_stars,
    nan_to_null,
)
from tastemesh.operators.joins import (
    fits_broadcast,
    with_match_flag,
    lookup_table,
    size_in_bytes,
)
from tastemesh.schemas import MEMBERSHIP_KEY, RATING_KEY
from tastemesh.session import materialize_with_metrics

Weighting = Literal["fractional", "unit"]


def get_latest_per_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the row with the highest `seq` per key, including nulls. Rows with equal `seq` must be exact duplicates."""
    return df.groupBy(*key_cols).agg(
        *(
            F.max_by(name, "seq").alias(name)
            for name in df.columns
            if name not in key_cols
        )
    )


def get_first_records(records: DataFrame) -> DataFrame:
    """Return the metadata record with the lowest `seq` for each business, preserving all of its fields."""
    first_records = (
        _drop_null_ids(records)
        .groupBy("gmap_id")
        .agg(F.min_by(F.struct("*"), "seq").alias("record"))
    )
    return first_records.select("record.*")


def get_business_ids(records: DataFrame) -> DataFrame:
    """Return the distinct `business_id` values in the metadata records."""
    return (
        _drop_null_ids(records).select(F.col("gmap_id").alias("business_id")).distinct()
    )


def get_latest_businesses(records: DataFrame) -> DataFrame:
    """Return the latest record per business. Statistics are copied from the metadata, never derived from ratings."""
    renamed = _drop_null_ids(records).select(
        F.col("gmap_id").alias("business_id"),
        F.col("name").alias("business_name"),
        missing_to_zero(F.col("avg_rating")).alias("avg_rating"),
        missing_to_zero(F.col("num_of_reviews")).alias("num_reviews"),
        "price",
        "latitude",
        "longitude",
        "seq",
    )
    return get_latest_per_key(renamed, ["business_id"])


def build_weighted_memberships(
    records: DataFrame, weighting: Weighting = "fractional"
) -> DataFrame:
    """Return one row per business and non-empty category that appears in any of its records.

    A fractional `weight` is 1 divided by the length of the latest array that contains the category, counting null,
    empty and duplicate entries. A unit weight is 1.
    """
    return get_latest_per_key(explode_categories(records, weighting), MEMBERSHIP_KEY)


def explode_categories(
    records: DataFrame, weighting: Weighting = "fractional"
) -> DataFrame:
    """Return `business_id, category, weight, seq` for each non-empty category in each record, including duplicates."""
    weights = {
        "fractional": F.try_divide(F.lit(1), F.size("category")),
        "unit": F.lit(1.0),
    }
    weighted = _drop_null_ids(records).withColumn("weight", weights[weighting])
    exploded = weighted.select(
        F.col("gmap_id").alias("business_id"),
        F.explode("category").alias("category"),
        "weight",
        "seq",
    )
    return exploded.where(F.col("category") != "")


def memberships(records: DataFrame) -> DataFrame:
    """Return the distinct `business_id, category` pairs in the metadata records."""
    return build_weighted_memberships(records).select(MEMBERSHIP_KEY)


def get_distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null `user_id` values, including those from invalid rows."""
    return df.select("user_id").dropna().distinct()


def normalize_ratings(ratings: DataFrame, whole_seconds: bool = True) -> DataFrame:
    """Add `normalized_rating` and `rated_at`, and round a fractional `rating` to an integer for storage."""
    return ratings.withColumns(
        {
            "normalized_rating": whole_stars(F.col("rating")),
            "rated_at": event_time(F.col("timestamp_ms"), whole_seconds),
            "rating": F.round(nan_to_null(F.col("rating"))).try_cast("int"),
        }
    )


def add_rejection_reason(ratings: DataFrame, known_businesses: DataFrame) -> DataFrame:
    """Add `reason`, the first validation check that a row fails, or null. `known_businesses` holds distinct ids."""
    ids, is_allowlist = _build_business_id_lookup(ratings, known_businesses)
    reason = (
        F.when(F.isnull("user_id"), "user_null")
        .when(F.isnull("business_id"), "business_null")
        .when(F.col("_listed") != is_allowlist, "business_unknown")
        .when(F.isnull("rating"), "rating_null")
    )
    return with_match_flag(ratings, ids, "_listed").select(
        *ratings.columns, reason.alias("reason")
    )


def filter_valid_ratings(ratings: DataFrame, known_businesses: DataFrame) -> DataFrame:
    """Return the rows that `add_rejection_reason` would not reject, using filters that push down to the scan."""
    non_null = ratings.where(
        F.isnotnull("user_id") & F.isnotnull("business_id") & F.isnotnull("rating")
    )
    ids, is_allowlist = _build_business_id_lookup(ratings, known_businesses)
    return non_null.join(
        ids, "business_id", "left_semi" if is_allowlist else "left_anti"
    )


def get_latest_ratings(ratings: DataFrame, known_businesses: DataFrame) -> DataFrame:
    """Return the valid rating with the highest `seq` for each user and known business, regardless of timestamp."""
    return get_latest_per_key(
        filter_valid_ratings(ratings, known_businesses), RATING_KEY
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to the distinct `keys` on all columns of `keys`."""
    return df.join(lookup_table(keys), keys.columns, "left_semi")


def _build_business_id_lookup(
    ratings: DataFrame, known_businesses: DataFrame
) -> tuple[DataFrame, bool]:
    """Return a lookup table of business ids and whether it lists the known ids (True) or the unknown ids (False).

    When the known ids are too large to broadcast, the unknown ids usually fit, which avoids shuffling the ratings.
    """
    ids = known_businesses.select("business_id")
    ids, size_bytes = materialize_with_metrics(ids, size_in_bytes(ids))
    if fits_broadcast(ids, size_bytes):
        return F.broadcast(ids), True
    rated_ids = with_match_flag(ratings.select("business_id").distinct(), ids, "_known")
    return lookup_table(rated_ids.where("NOT _known").drop("_known")), False


def _drop_null_ids(records: DataFrame) -> DataFrame:
    return records.where(F.isnotnull("gmap_id"))
