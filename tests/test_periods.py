"""Check the time-interval operators against brute-force results."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tastemesh import configure, schemas
from tastemesh.operators.periods import (
    EVER,
    FOREVER,
    build_rating_versions,
    point_in_time_join,
    join_top_events,
    running_sums,
)
from tests.support import create_df, collect_sorted_rows

EVENT_COLUMNS = "event int, key string, moment long"
PERIOD_COLUMNS = "period int, key string, since long, until long, depth int"


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


def test_point_in_time_join_matches_events_to_containing_periods(spark, rng):
    timestamps = [
        EVER,
        -(2**40),
        -17,
        -1,
        0,
        1,
        15,
        16,
        17,
        255,
        256,
        2**50,
        2**50 + 1,
        FOREVER,
    ]
    periods = [
        (n, rng.choice("ab"), *sorted(rng.sample(timestamps, 2)), rng.randint(-3, 9))
        for n in range(60)
    ]
    events = [(n, key, ts) for n, ts in enumerate(timestamps[:-1]) for key in "ab"]
    matches = [
        (event, p)
        for event in events
        for p in periods
        if event[1] == p[1] and p[2] <= event[2] < p[3]
    ]
    events_df = create_df(spark, events, EVENT_COLUMNS)
    periods_df = create_df(spark, periods, PERIOD_COLUMNS)

    assert collect_sorted_rows(
        point_in_time_join(events_df, periods_df, ["key"]), "event", "period"
    ) == sorted((event[0], period[0]) for event, period in matches)
    totals_df = point_in_time_join(
        events_df, running_sums(periods_df, ["key"], {"total": F.col("depth")}), ["key"]
    )
    assert collect_sorted_rows(totals_df, "event", "key", "total") == [
        (
            *event[:2],
            sum(
                period[4] for matched_event, period in matches if matched_event == event
            ),
        )
        for event in events
    ]


def test_join_top_events_returns_top_events_with_bounded_extra_rows(spark, rng):
    events = [
        (event, "k", ts)
        for ts, event in enumerate(rng.sample(range(1024), 1024), start=1)
    ]
    bounds = [sorted(rng.sample(range(1, 1030), 2)) for _ in range(40)] + [
        (1, FOREVER),
        (7, 8),
        (1024, FOREVER),
    ]
    periods = [
        (n, "k", since, until, rng.randint(1, 4))
        for n, (since, until) in enumerate(bounds)
    ]
    events_df = create_df(spark, events, EVENT_COLUMNS)
    periods_df = create_df(spark, periods, PERIOD_COLUMNS)
    joined_rows = collect_sorted_rows(
        join_top_events(periods_df, events_df, ["key"], ["event"]), "period", "event"
    )
    for period_id, _, since, until, depth in periods:
        events_in_period = sorted(
            event for event, _, ts in events if since <= ts < until
        )
        actual = [event for period, event in joined_rows if period == period_id]
        assert actual[:depth] == events_in_period[:depth]
        assert set(actual) <= set(events_in_period) and len(actual) <= 20 * depth


def test_rating_versions_use_highest_seq_received(spark, rng):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    arrivals = [(seq, seq + rng.choice([0, 0, 1, 40])) for seq in range(1, 120)]
    writes = [
        (seq, "b", "u", seq, None, datetime(1970, 1, 1) + timedelta(microseconds=ts))
        for seq, ts in arrivals
    ]
    ratings_df = create_df(
        session,
        [("u", "b", 0), ("u", "other", 0)],
        "user_id string, business_id string, rating int",
    )
    versions_df = build_rating_versions(
        ratings_df, create_df(session, writes * 2, schemas.RATING_WRITES_SCHEMA)
    )
    versions = collect_sorted_rows(versions_df, "rating", "since", "until")
    for as_of in range(170):
        expected = max((seq for seq, ts in arrivals if ts <= as_of), default=0)
        assert [
            rating for rating, since, until in versions if since <= as_of < until
        ] == [expected]
