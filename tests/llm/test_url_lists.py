"""URL blocklist and allowlist tests. All hosts and list entries are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tastemesh.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.llm.corpus import with_conflicting_columns
from tests.support import counting_rows, create_df, collect_sorted_rows

ACTIONS = ["block", "allow", "remove"]
FAR_FUTURE_DAY = 10**6


def day_to_timestamp(epoch_day: int | None) -> datetime | None:
    return (
        None
        if epoch_day is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=epoch_day)
    )


def create_changes_df(spark, rows):
    schema = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
    return with_conflicting_columns(
        create_df(
            spark,
            [
                (*row[:3], day_to_timestamp(row[3]), day_to_timestamp(row[4]))
                for row in rows
            ],
            schema,
        ),
        "entry",
    )


def create_captures_df(spark, rows):
    captures_df = create_df(
        spark,
        [(url, day_to_timestamp(day)) for url, day in rows],
        "url string, fetched_at timestamp",
    )
    return with_conflicting_columns(
        captures_df, "capture", "entry", "pattern", "period", "blocked"
    )


def replay_and_look_up_url(
    changes: list[tuple], url: str, as_of_day: int
) -> tuple[bool, str | None]:
    """Replay the change log through `as_of_day` and return the URL's blocked flag and matching pattern."""
    sorted_changes = sorted(
        changes,
        key=lambda row: (row[3], ACTIONS.index(row[2]), row[4] or FAR_FUTURE_DAY),
    )
    entries = {
        (name, pattern): (action, expiry_day)
        for name, pattern, action, effective_day, expiry_day in sorted_changes
        if effective_day <= as_of_day
    }
    host, *path = url.split("/")
    matches = []
    for (_, pattern), (action, expiry_day) in entries.items():
        domain, *prefix = pattern.split("/")
        is_match = f".{host}".endswith(f".{domain}") and path[: len(prefix)] == prefix
        if (
            is_match
            and action != "remove"
            and as_of_day < (expiry_day or FAR_FUTURE_DAY)
        ):
            matches.append((domain.count("."), len(prefix), action == "allow", pattern))
    *_, is_allowed, pattern = max(matches, default=(True, None))
    return not is_allowed, pattern


@pytest.mark.parametrize("days", [30, 1])
def test_blocked_flags_match_log_replay_for_any_period(spark, days):
    rng = random.Random(12)
    hosts = ["a.test", "b.a.test", "ba.test", "c.b.a.test"]
    urls = [host + path for host in hosts for path in ("", "/x", "/xy", "/x/y")]
    field_choices = ["ads", None], urls, ACTIONS, range(-9, 71), [None, 20, 55]
    changes = [tuple(map(rng.choice, field_choices)) for _ in range(150)]
    captures = [(url, day) for url in urls for day in range(-12, 80)] + [
        (urls[0], 30)
    ] * 50
    flagged_df = flag_blocked_captures(
        create_captures_df(spark, captures),
        create_changes_df(spark, changes * 2),
        timedelta(days=days),
    )
    actual = collect_sorted_rows(
        flagged_df,
        "url",
        F.unix_date(F.to_date("fetched_at")),
        "blocked",
        "pattern",
        "entry",
    )
    assert Counter(actual) == Counter(
        (url, day, *replay_and_look_up_url(changes, url, day), "my entry")
        for url, day in captures
    )


def test_intervals_end_at_the_next_change_or_at_expiry(spark):
    events = [
        ("block", 1, None),
        ("remove", 50, None),
        ("block", 60, 70),
        ("block", 90, None),
        ("allow", 90, None),
    ]
    changes = [("ads", "HTTP://A.test./x/", *event) for event in events]
    incomplete = [
        (None, "block", 1, None),
        ("a.test/x", None, 2, None),
        ("a.test/x", "allow", None, 3),
    ]
    changes += [("ads", *change) for change in incomplete]
    bounds = [F.unix_date(F.to_date(name)) for name in ("valid_from", "valid_to")]
    assert collect_sorted_rows(
        build_validity_intervals(create_changes_df(spark, changes)),
        *bounds,
        "pattern",
        "action",
    ) == [
        (1, 50, "a.test/x", "block"),
        (60, 70, "a.test/x", "block"),
        (90, None, "a.test/x", "allow"),
    ]


def test_normalizes_urls_and_handles_malformed_captures(spark):
    blocked_urls = [
        "HTTPS://me@WWW.A.test.:8080//%78/y?q#f",
        " //a.test/x ",
        "a.test/x/%zz",
        "a.test/x" + "/y" * 50_000,
    ]
    allowed_urls = [
        "http://a.test@b.test/x",
        "http://b.test/a.test/x",
        "http://a.test/?/x",
        "a.test/X",
        "",
        "///",
        None,
    ]
    captures_df = create_captures_df(
        spark, [(url, 5) for url in blocked_urls + allowed_urls] + [("a.test/x", None)]
    )
    flagged_df = flag_blocked_captures(
        captures_df, create_changes_df(spark, [("ads", "a.test/x", "block", 5, None)])
    )
    assert dict(collect_sorted_rows(flagged_df, "url", "blocked")) == {
        url: url in blocked_urls for url in [*blocked_urls, *allowed_urls, "a.test/x"]
    }


def test_outlier_date_does_not_explode_entries_per_period(spark):
    changes_df = create_changes_df(
        spark, [("ads", f"host{i}.test", "block", 0, None) for i in range(100)]
    )
    captures = [(f"host{i % 100}.test", i) for i in range(300)] + [
        ("host1.test", 2_900_000)
    ]
    with counting_rows(spark) as row_counts:
        assert (
            flag_blocked_captures(create_captures_df(spark, captures), changes_df)
            .where("blocked")
            .count()
            == 301
        )
    assert row_counts["read"] + row_counts["shuffled"] < 30 * len(captures)


def test_empty_tables(spark):
    captures_df = create_captures_df(spark, [("a", 1)])
    changes_df = create_changes_df(spark, [("ads", "a", "block", 1, None)])
    assert flag_blocked_captures(captures_df.limit(0), changes_df).count() == 0
    assert collect_sorted_rows(
        flag_blocked_captures(captures_df, changes_df.limit(0)), "blocked"
    ) == [(False,)]
