"""Temporal operators for half-open validity periods `[since, until)` and events at a `moment`, all integers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.operators.joins import (
    broadcast_if_small,
    lookup_table,
    size_in_bytes,
    union_all,
)
from tastemesh.operators.ranking import (
    Order,
    Ranker,
    add_row_number_per_key,
    join_top_ranked,
    top_k,
)
from tastemesh.schemas import RATING_KEY
from tastemesh.session import materialize, materialize_with_metrics

EVER, FOREVER = -(2**63), 2**63 - 1


def to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970, independent of the session time zone."""
    return F.timestamp_diff(
        "microsecond",
        F.lit("1970-01-01").cast("timestamp_ntz"),
        F.col(timestamp_col).cast("timestamp_ntz"),
    )


def period(
    since: Column | str = "since", until: Column | str = "until"
) -> dict[str, Column]:
    """Return the `since` and `until` columns, treating a null bound as unbounded."""
    return {
        "since": F.coalesce(since, F.lit(EVER)),
        "until": F.coalesce(until, F.lit(FOREVER)),
    }


def build_rating_versions(ratings: DataFrame, writes: DataFrame) -> DataFrame:
    """Return `user_id, business_id, rating, since, until` for every version of the pairs in `writes`.

    A write is valid from its `received_at` until a higher `seq` is received. That running minimum is computed within
    range partitions and then across them, so a frequently updated pair is spread over many tasks.
    """
    distinct_writes = writes.select(
        *RATING_KEY, "seq", "rating", to_epoch_micros("received_at").alias("since")
    ).distinct()
    partitioned = materialize(
        distinct_writes.repartitionByRange(*RATING_KEY, "seq").withColumn(
            "range", F.spark_partition_id()
        )
    )

    def min_following_since(partition_cols: list[str], order_col: str) -> Column:
        later_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min("since").over(later_rows)

    range_key = [*RATING_KEY, "range"]
    range_starts = partitioned.groupBy(*range_key).agg(F.min("since").alias("since"))
    written_versions = (
        partitioned.join(
            range_starts.select(
                *range_key, min_following_since(RATING_KEY, "range").alias("until")
            ),
            range_key,
        )
        .withColumn(
            "until",
            F.least("until", min_following_since(range_key, "seq"), F.lit(FOREVER)),
        )
        .where(F.col("since") < F.col("until"))
    )
    first_writes = lookup_table(
        range_starts.groupBy(*RATING_KEY).agg(F.min("since").alias("until"))
    )
    versions = union_all(
        written_versions, ratings.join(first_writes, RATING_KEY)
    ).withColumns(period())
    return lookup_table(versions.select(*RATING_KEY, "rating", "since", "until"))


def running_sums(
    periods: DataFrame, key_cols: list[str], terms: dict[str, Column]
) -> DataFrame:
    """Return consecutive periods per key, with each term summed over the rows valid throughout the period.

    Rows are pre-aggregated to one delta per key and timestamp, so the window processes only the change points.
    """
    boundaries = F.array(
        F.struct(F.col("since").alias("_step"), F.lit(1).alias("_sign")),
        F.struct(F.col("until").alias("_step"), F.lit(-1).alias("_sign")),
    )
    deltas = (
        periods.where(F.col("since") < F.col("until"))
        .select("*", F.inline(boundaries))
        .where(F.col("_step") != FOREVER)
        .groupBy(*key_cols, "_step")
        .agg(
            *(F.sum(term * F.col("_sign")).alias(name) for name, term in terms.items())
        )
    )
    window = Window.partitionBy(*key_cols).orderBy("_step")
    sums = {
        name: F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0))
        for name in terms
    }
    return deltas.withColumns(
        sums | period("_step", F.lead("_step").over(window))
    ).drop("_step")


def point_in_time_join(
    events: DataFrame, periods: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Join each event to the periods with the same key that contain its `moment`.

    Each period is binned by the common byte prefix of its bounds, and each event probes the bin for every prefix of
    its `moment`. An event is therefore compared only with nearby periods rather than all periods of its key.
    """
    # All empty or zero prefixes share one bin, the one with all eight bytes dropped.
    prefix = F.expr("if(_dropped < 8, shiftrightunsigned(_at, 8 * _dropped), 0)")
    suffix_bytes = F.ceil(
        F.length(F.hex(F.col("since").bitwiseXOR(F.col("until") - 1))) / 2
    ).cast("int")
    binned_periods = periods.withColumns(
        {"_at": F.col("since"), "_dropped": suffix_bytes}
    ).withColumns(
        {
            "_prefix": prefix,
            "_dropped": F.when(prefix == 0, 8).otherwise(F.col("_dropped")),
        }
    )
    binned_events = (
        events.withColumns(
            {
                "_at": F.col("moment"),
                "_dropped": F.explode(F.sequence(F.lit(1), F.lit(8))),
            }
        )
        .withColumn("_prefix", prefix)
        .where((F.col("_prefix") != 0) | (F.col("_dropped") == 8))
    )
    candidates = (
        binned_events.hint("merge")
        .join(binned_periods, [*key_cols, "_dropped", "_prefix"])
        .drop("_at", "_dropped", "_prefix")
    )
    return candidates.where(
        (F.col("since") <= F.col("moment")) & (F.col("moment") < F.col("until"))
    )


def join_top_events(
    periods: DataFrame,
    events: DataFrame,
    key_cols: list[str],
    order: Order,
    ranker: Ranker = top_k,
) -> DataFrame:
    """Join each period to at least the top `depth` events, by `order`, that have its key and fall within it.

    `moment` must be positive. Each period is decomposed into a few spans with power-of-two lengths, as in a segment
    tree, and the top events of each span are ranked once for all periods.
    """
    num_levels = (events.agg(F.max("moment")).first()[0] or 0).bit_length()
    max_depth = periods.agg(F.max("depth")).first()[0] or 1
    span_key = [*key_cols, "span"]
    event_spans = _explode_events_to_spans(events, "moment", num_levels)
    return join_top_ranked(
        _split_periods_into_spans(periods, "since", "until", num_levels),
        ranker(event_spans, span_key, order, max_depth),
        span_key,
    )


def join_top_periods(
    events: DataFrame,
    periods: DataFrame,
    key_cols: list[str],
    order: Order,
    max_depth: int,
) -> DataFrame:
    """Like `point_in_time_join`, but join only enough periods to include each event's top `depth` by `order`.

    Periods are ranked once per span, which avoids joining every event of a hot key to all of that key's periods.
    """
    (event_spans, period_spans), span_key = assign_shared_spans(
        events, periods, key_cols
    ), [*key_cols, "span"]
    events_with_limit = event_spans.withColumn("_wanted", F.col("depth"))
    return join_top_ranked(
        events_with_limit,
        top_k(period_spans, span_key, order, max_depth),
        span_key,
        "_wanted",
    ).drop("span", "rank")


def assign_shared_spans(
    events: DataFrame, periods: DataFrame, key_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Explode events and periods by `span`, so that containment can be evaluated with an equi-join.

    An event and a period with the same key share exactly one span if the period contains the event, and none otherwise.
    Time is compressed to the ranks of each key's period boundaries, so row replication is logarithmic in the number of
    boundaries. A fully unbounded period is not replicated.
    """
    boundaries = periods.select(
        *key_cols, F.explode(F.array("since", "until")).alias("_at")
    ).distinct()
    ranks = add_row_number_per_key(boundaries, key_cols, ["_at"], "_tick").select(
        *key_cols, "_at", (F.col("_tick") - 1).alias("_tick")
    )
    ranks, size_bytes, max_rank = materialize_with_metrics(
        ranks, size_in_bytes(ranks), F.max("_tick")
    )
    ranks = broadcast_if_small(ranks, size_bytes)
    num_levels = (max_rank or 0).bit_length()
    start_ranks = ranks.toDF(*key_cols, "since", "_first")
    end_ranks = ranks.toDF(*key_cols, "until", "_end")

    elementary_intervals = start_ranks.withColumn("_end", F.col("_first") + 1).join(
        end_ranks, [*key_cols, "_end"]
    )
    compressed_periods = periods.join(start_ranks, [*key_cols, "since"]).join(
        end_ranks, [*key_cols, "until"]
    )
    compressed_periods = compressed_periods.withColumn(
        "_end", F.when(F.col("until") == FOREVER, FOREVER).otherwise(F.col("_end"))
    )
    return (
        _explode_events_to_spans(
            point_in_time_join(events, elementary_intervals, key_cols),
            "_first",
            num_levels,
        ).select(*events.columns, "span"),
        _split_periods_into_spans(
            compressed_periods, "_first", "_end", num_levels
        ).select(*periods.columns, "span"),
    )


def _explode_events_to_spans(
    events: DataFrame, time_col: str, num_levels: int
) -> DataFrame:
    """Explode each event into one row per span width, with the `span` that contains it."""
    return _with_span_id(
        _explode_span_widths(events, num_levels).withColumn(
            "span", F.expr(f"{time_col} div _width")
        )
    )


def _split_periods_into_spans(
    periods: DataFrame, since_col: str, until_col: str, num_levels: int
) -> DataFrame:
    """Explode each period into the fewest spans that exactly cover its range below `2 ** num_levels`."""
    start = F.expr(f"({since_col} + _width - 1) div _width")
    end = F.expr(f"least({until_col}, {2**num_levels}) div _width")
    boundary_spans = F.array(
        F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1)
    )
    period_spans = (
        _explode_span_widths(periods, num_levels)
        .where(start < end)
        .withColumn("span", F.explode(boundary_spans))
    )
    return _with_span_id(period_spans.where(F.isnotnull("span")))


def _explode_span_widths(df: DataFrame, num_levels: int) -> DataFrame:
    return df.withColumn(
        "_width",
        F.explode(
            F.array(*(F.lit(2**level).cast("long") for level in range(num_levels + 1)))
        ),
    )


def _with_span_id(df: DataFrame) -> DataFrame:
    """Identify each span by twice its midpoint, which is unique across span widths."""
    return df.withColumn("span", (2 * F.col("span") + 1) * F.col("_width")).drop(
        "_width"
    )
