"""Skew-resistant joins and related helpers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tastemesh.session import run_concurrently, materialize, materialize_with_metrics
from tastemesh.settings import BROADCAST_BYTES, TILE_ROWS, get_shuffle_partition_count

_BYTES_PER_FIELD = 16


def lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and mark it for broadcast if its measured size allows.

    Materializing also helps when the table is too large to broadcast. Adaptive query execution (AQE) splits skewed
    keys only if both sides of the join come directly from a shuffle, which an aggregate on the join key does not.
    """
    return broadcast_if_small(*materialize_with_metrics(frame, size_in_bytes(frame)))


def lookup_table_or_none(frame: DataFrame) -> DataFrame | None:
    """Like `lookup_table`, but return None if the DataFrame is empty."""
    table, size_bytes = materialize_with_metrics(frame, size_in_bytes(frame))
    return broadcast_if_small(table, size_bytes) if size_bytes else None


def size_in_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of the DataFrame."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(frame.columns)).cast("long")
    for field in frame.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to the table if it passes `fits_broadcast`."""
    return F.broadcast(table) if fits_broadcast(table, size_bytes) else table


def fits_broadcast(table: DataFrame, size_bytes: int) -> bool:
    """Return whether the session allows broadcasts and the table's measured size is within the limit."""
    return allows_broadcast(table) and size_bytes <= BROADCAST_BYTES.of(table)


def allows_broadcast(table: DataFrame) -> bool:
    return not table.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def with_match_flag(
    frame: DataFrame, keys: DataFrame | None, flag_col: str
) -> DataFrame:
    """Add a boolean column for whether each row matches one of the distinct `keys`. None matches every row."""
    if keys is None:
        return frame.withColumn(flag_col, F.lit(True))
    joined = frame.join(keys.withColumn(flag_col, F.lit(True)), keys.columns, "left")
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match one of the `keys` and rows that definitely do not.

    The keys are hashed into a bitmap that can be broadcast regardless of the key count. The false positive rate rises
    as it fills up. Apply later key checks with `with_match_flag`: Spark would push a semi or anti join below the filter.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    num_words = max(BROADCAST_BYTES.of(keys) // (2 * _BYTES_PER_FIELD), 1)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("_bits")
    bitmap = broadcast_if_small(
        keys.groupBy(word_index.alias("_word")).agg(bits), BROADCAST_BYTES.of(keys)
    )
    joined = df.withColumn("_word", word_index).join(bitmap, "_word", "left")
    is_set = F.getbit("_bits", bit_index).eqNullSafe(1)
    return joined.where(is_set).select(df.columns), joined.where(~is_set).select(
        df.columns
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    salt_col: str,
    rows_per_key: Column,
) -> DataFrame:
    """Run a salted many-to-many equi-join with evenly distributed output. The sides are aliased `a` and `b`.

    AQE detects skew by input size, so it misses keys with few input rows but a large join output. Here each key's
    rows are split into tiles by the hash of `salt_col`, and each pair of tiles gets its own join key.
    `rows_per_key` estimates a key's row count and must be the same on both sides.
    """
    num_partitions = get_shuffle_partition_count(left)
    num_tiles = F.least(
        F.ceil(rows_per_key / TILE_ROWS.of(left)),
        F.lit(2 * math.isqrt(num_partitions) + 1),
    ).cast("int")

    def add_salt(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_own", F.pmod(F.hash(salt_col), num_tiles))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
            .withColumn(
                "_meeting",
                F.least("_own", "_other") * num_tiles + F.greatest("_own", "_other"),
            )
            .repartition(num_partitions, *on, "_meeting")
        )

    key_conditions = [
        F.col(f"a.{column}") == F.col(f"b.{column}") for column in (*on, "_meeting")
    ]
    # Written as differences so Spark treats them as join filters rather than extra shuffle keys. Either implies the
    # other, but using both makes the two sides of a self-join need the same columns, so they can reuse one shuffle.
    tile_condition = (F.col("a._own") - F.col("b._other") == 0) & (
        F.col("a._other") - F.col("b._own") == 0
    )
    return (
        add_salt(left)
        .alias("a")
        .hint("merge")
        .join(add_salt(right).alias("b"), [*key_conditions, tile_condition])
    )


def unique_pair_condition(id_col: str) -> Column:
    """Return a condition that deduplicates unordered pairs in a self-join whose side `a` has only `in_focus` rows."""
    return (F.col(f"a.{id_col}") < F.col(f"b.{id_col}")) | ~F.col("b.in_focus")


def symmetrize_pairs(pairs: DataFrame, id_col: str) -> DataFrame:
    """Expand each `<id_col>_1, <id_col>_2` pair into one `<id_col>, neighbor_id` row per direction, in one pass."""
    first_col = f"{id_col}_1"
    second_col = f"{id_col}_2"
    directions = F.array(
        F.struct(
            F.col(first_col).alias(id_col), F.col(second_col).alias("neighbor_id")
        ),
        F.struct(
            F.col(second_col).alias(id_col), F.col(first_col).alias("neighbor_id")
        ),
    )
    return pairs.select(F.inline(directions), "*").drop(first_col, second_col)


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def common_neighbors(
    pairs: DataFrame, user_edges: DataFrame, business_edges: DataFrame
) -> DataFrame:
    """For each `user_id, business_id` pair, join the user and business edges that share a `neighbor_id`.

    Either endpoint may have a very high degree, so each pair expands its lower-degree endpoint and looks up the other.
    """

    def count_degrees(edges: DataFrame, id_col: str) -> DataFrame:
        return lookup_table(
            edges.groupBy(id_col).agg(F.count("*").alias(f"{id_col}_degree"))
        )

    user_degrees, business_degrees = run_concurrently(
        pairs.sparkSession,
        lambda: count_degrees(user_edges, "user_id"),
        lambda: count_degrees(business_edges, "business_id"),
    )
    with_degrees = materialize(
        pairs.join(user_degrees, "user_id").join(business_degrees, "business_id")
    )
    user_has_lower_degree = F.col("user_id_degree") <= F.col("business_id_degree")
    from_user = (
        with_degrees.where(user_has_lower_degree)
        .select("user_id", "business_id")
        .join(user_edges, "user_id")
    )
    from_business = (
        with_degrees.where(~user_has_lower_degree)
        .select("user_id", "business_id")
        .join(business_edges, "business_id")
    )
    return union_all(
        from_user.join(business_edges, ["business_id", "neighbor_id"]),
        from_business.join(user_edges, ["user_id", "neighbor_id"]),
    )
