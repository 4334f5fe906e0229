"""Check crawled URLs against the block and allow lists that were in effect when each page was fetched.

The lists are given as a timestamped changelog. A pattern is a domain, which matches its subdomains, and an optional
path, which matches its subpaths. Hosts are case-insensitive; scheme, user, port, query and fragment are ignored.

Time is bucketed into periods, and both the changelog and the join are keyed by pattern and period. A capture is thus
joined only to entries in its own period, which avoids skew from hosts with a long history or many captures.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.llm.frames import stored
from tastemesh.operators.joins import lookup_table
from tastemesh.operators.prepare import filter_by_keys

_URL_PARTS_PATTERN = r"(?is)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?(\[[^\]/]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#]*)"


def build_validity_intervals(
    changes: DataFrame, period: timedelta = timedelta(days=30)
) -> DataFrame:
    """Convert `list_name, pattern, action, effective_at, expires_at` changelog rows into validity intervals.

    `action` is `block`, `allow` or `remove`. An entry is valid from `effective_at` until it expires or until the next
    change to the same pattern in the same list, whichever comes first. Returns `list_name, pattern, action, valid_from`
    and `valid_to`, which is exclusive and null for open-ended intervals.

    For changes with the same timestamp, precedence is `remove`, `allow`, `block`, with ties broken by latest expiry.
    Rows without a host, a timestamp or a known action are dropped. A null `list_name` is treated as its own list.
    """
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    action_priority = F.array_position(
        F.lit(["block", "allow", "remove"]), F.col("action")
    )
    expiry = F.col("expires_at").cast("timestamp")
    valid_changes = changes.where(
        (action_priority > 0) & F.isnotnull("effective_at") & (F.size(labels) > 0)
    ).select(
        F.struct(
            "list_name", _build_url_pattern(labels, segments).alias("pattern")
        ).alias("entry"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.struct(
            action_priority, F.isnull(expiry), "action", expiry.alias("expires_at")
        ).alias("change"),
    )
    deduplicated = valid_changes.groupBy("entry", "valid_from").agg(
        F.max("change").alias("change")
    )
    deduplicated = stored(
        deduplicated.withColumn("period", _period_index("valid_from", period))
    )

    periods = deduplicated.groupBy("entry", "period").agg(
        F.min("valid_from").alias("first_change")
    )
    next_period_change = F.lead("first_change").over(
        Window.partitionBy("entry").orderBy("period")
    )
    period_bounds = periods.select(
        "entry", "period", next_period_change.alias("first_change_after_period")
    )
    next_change_in_period = F.lead("valid_from").over(
        Window.partitionBy("entry", "period").orderBy("valid_from")
    )
    valid_to = F.least(
        F.coalesce(next_change_in_period, "first_change_after_period"),
        "change.expires_at",
    )
    intervals = deduplicated.join(period_bounds, ["entry", "period"]).select(
        "entry.*", "change.action", "valid_from", valid_to.alias("valid_to")
    )
    return intervals.where(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def flag_blocked_captures(
    captures: DataFrame, changes: DataFrame, period: timedelta = timedelta(days=30)
) -> DataFrame:
    """Add `blocked` and the best matching entry's `list_name, pattern, valid_from, valid_to` to `url, fetched_at` rows.

    Among the entries valid at fetch time, the longest domain takes precedence, then the longest path, then `allow`.
    A capture without a host, a timestamp or a matching entry is not blocked. All rows are preserved, including
    duplicates, and input columns with the added names are replaced. `period` does not affect the result.
    """
    intervals = stored(build_validity_intervals(changes, period))
    capture_key = F.struct(
        captures["url"], captures["fetched_at"].cast("timestamp").alias("at")
    )
    distinct_captures = stored(
        captures.select(capture_key.alias("capture"))
        .where("capture.at IS NOT NULL")
        .distinct()
    )

    fetched_at = F.col("capture.at")
    is_active = (F.col("valid_from") <= fetched_at) & (
        F.isnull("valid_to") | (fetched_at < F.col("valid_to"))
    )
    candidates = stored(
        filter_by_keys(
            _explode_candidate_patterns(distinct_captures, intervals, period),
            intervals.select("pattern").distinct(),
        )
    )
    entries = lookup_table(_explode_intervals_by_period(intervals, candidates, period))
    matches = candidates.join(entries, ["pattern", "period"]).where(is_active)
    entry_columns = ["list_name", "pattern", "valid_from", "valid_to"]
    precedence = F.struct(
        *_depths("pattern"),
        (F.col("action") == "allow").alias("allows"),
        *entry_columns,
    )
    best_matches = lookup_table(
        matches.groupBy("capture").agg(F.max(precedence).alias("entry"))
    )

    base_df = captures.drop("blocked", *entry_columns)
    entry = best_matches["entry"]
    return base_df.join(
        best_matches, capture_key == best_matches["capture"], "left"
    ).select(
        base_df["*"],
        F.coalesce(~entry["allows"], F.lit(False)).alias("blocked"),
        *(entry[name].alias(name) for name in entry_columns),
    )


def _explode_intervals_by_period(
    intervals: DataFrame, candidates: DataFrame, period: timedelta
) -> DataFrame:
    """Return one row per interval and overlapping period in which the interval's pattern has a capture."""
    interval_periods = intervals.join(
        lookup_table(candidates.select("pattern", "period").distinct()), "pattern"
    )
    last_period = F.coalesce(_period_index("valid_to", period), "period")
    return interval_periods.where(
        F.col("period").between(_period_index("valid_from", period), last_period)
    )


def _explode_candidate_patterns(
    captures: DataFrame, intervals: DataFrame, period: timedelta
) -> DataFrame:
    """Generate every pattern that could match each capture, up to the maximum domain and path depth of any entry."""
    max_labels, max_segments = (
        depth or 0 for depth in intervals.agg(*map(F.max, _depths("pattern"))).first()
    )
    url = F.col("capture.url")
    parsed = captures.withColumns(
        {"labels": _host_labels(url), "segments": _path_segments(url)}
    )

    def explode_depths(parts_col: str, max_depth: int) -> Column:
        return F.explode(
            F.sequence(
                F.lit(0),
                F.least(F.coalesce(F.size(parts_col), F.lit(0)), F.lit(max_depth)),
            )
        )

    domains = parsed.withColumn("n_labels", explode_depths("labels", max_labels)).where(
        "n_labels > 0"
    )
    paths = domains.withColumn("n_segments", explode_depths("segments", max_segments))
    domain = F.slice("labels", -F.col("n_labels"), F.col("n_labels"))
    path = F.slice("segments", 1, F.col("n_segments"))
    return paths.select(
        "capture",
        _build_url_pattern(domain, path).alias("pattern"),
        _period_index("capture.at", period).alias("period"),
    )


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    path = F.rtrim(F.regexp_extract(url, _URL_PARTS_PATTERN, 2))
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.array_remove(F.split(F.coalesce(decoded, path), r"[/\\]"), "")


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _depths(pattern_col: str) -> tuple[Column, Column]:
    """Return the number of domain labels and path segments in a normalized pattern."""
    return (
        F.size(F.split(F.substring_index(pattern_col, "/", 1), r"\.")),
        F.size(F.split(pattern_col, "/")) - 1,
    )


def _period_index(timestamp_col: str, period: timedelta) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / period.total_seconds())
