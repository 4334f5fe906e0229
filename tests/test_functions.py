import csv
import io
from datetime import UTC, datetime

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tastemesh.functions.ratings import event_time, whole_stars
from tastemesh.functions.scores import rounded_cosine, rounded_jaccard
from tests.support import create_df

EDGE_CASE_TEXT = st.text(
    st.sampled_from("ab ,'\"\\\n\r\t[]\x00\xa0é\u2028\U0001f355xuN"), max_size=8
) | st.just("None")
NAME_LISTS = st.lists(
    st.lists(st.none() | EDGE_CASE_TEXT, max_size=4), min_size=25, max_size=25
)

fast_hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, values, data_type):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return (
        df.select(expression(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def test_ratings_map_to_whole_stars(spark):
    ratings = [
        4.5,
        4.49,
        3.5,
        2.5,
        1.5,
        1.4999999999999998,
        -1.0,
        10.0,
        None,
        float("nan"),
    ]
    assert evaluate_expression(spark, whole_stars, ratings, "double") == [
        5,
        4,
        4,
        3,
        2,
        1,
        1,
        5,
        1,
        1,
    ]


def test_event_time_floors_to_seconds_and_nulls_out_of_range_years(spark):
    millis = [
        1539819804101,
        -1,
        -30610224000000,
        -30610224000001,
        253402300799999,
        253402300800000,
        -(2**63),
        None,
    ]
    times = [
        (2018, 10, 17, 23, 43, 24),
        (1969, 12, 31, 23, 59, 59),
        (1000, 1, 1),
        None,
        (9999, 12, 31, 23, 59, 59),
    ]
    expected = [time and datetime(*time, tzinfo=UTC) for time in times] + [None] * 3
    assert evaluate_expression(spark, event_time, millis, "long") == expected


def test_event_time_can_keep_milliseconds(spark):
    [timestamp] = evaluate_expression(
        spark, lambda ms: event_time(ms, whole_seconds=False), [1539819804101], "long"
    )
    assert timestamp.microsecond == 101_000


def test_scores_round_half_up(spark):
    sums = [
        [31.0, 32.0, 32.0],
        [-31.0, 32.0, 32.0],
        [141.0, 160.0, 160.0],
        [0.0, 0.0, 9.0],
    ]
    cosines = evaluate_expression(
        spark, lambda s: rounded_cosine(s[0], s[1], s[2]), sums, "array<double>"
    )
    assert cosines == [0.9688, -0.9688, 0.8813, 0]
    sizes = [[2, 2, 3], [255, 255, 512]]
    assert evaluate_expression(
        spark, lambda s: rounded_jaccard(s[0], s[1], s[2]), sizes, "array<int>"
    ) == [0.66666667, 0.49804688]
