"""Validate approximations and model outputs against exact results and held-out ratings."""

import numpy as np
import pytest

from tastemesh.models.blend import fit_blend_weights
from tastemesh.queries import definitions, exploration, recommendations, similarity
from tests.support import create_df, collect_sorted_rows, fetch_sql_rows

RATINGS_SQL = (
    f"WITH {definitions.RATINGS} SELECT user_id, business_id, rating FROM ratings"
)
HELD_OUT_SQL = f"WITH {definitions.RATINGS}, {definitions.HELD_OUT} FROM held_out"


@pytest.fixture(scope="module")
def larger_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def assert_estimates_close(
    actual: list[tuple], expected: list[tuple], tolerance: float
) -> None:
    """Assert that the estimate in the last column is within tolerance and all other columns match exactly."""
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=tolerance, abs=1
    )


@pytest.mark.parametrize("tables", ["larger_dir", "hubs_dir"])
def test_approx_category_audience_is_within_tolerance(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""WITH {definitions.MEMBERSHIPS} SELECT category, count(*), count(DISTINCT user_id)
        FROM raw_ratings JOIN memberships USING (business_id)
        WHERE user_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1 ORDER BY 1"""
    assert_estimates_close(
        collect_sorted_rows(exploration.approx_category_audience(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_sql),
        0.03,
    )


@pytest.mark.parametrize("tables", ["larger_dir", "hubs_dir"])
def test_approx_co_rater_counts_are_within_tolerance(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""WITH {definitions.RATINGS} SELECT a.user_id, count(DISTINCT business_id), count(DISTINCT b.user_id) - 1
        FROM ratings a JOIN ratings b USING (business_id) GROUP BY 1 ORDER BY 1"""
    assert_estimates_close(
        collect_sorted_rows(exploration.approx_co_rater_counts(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_sql),
        0.07,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "hubs_dir"])
def test_user_similarity_planned_from_a_sample_is_complete_and_deterministic(
    spark, tables, request
):
    data_dir = request.getfixturevalue(tables)
    actual = collect_sorted_rows(similarity.approx_user_similarity(spark, data_dir))
    assert actual == sorted(fetch_sql_rows(data_dir, similarity.USER_SIMILARITY_SQL))

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert (
        collect_sorted_rows(similarity.approx_user_similarity(other_session, data_dir))
        == actual
    )


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "larger_dir"), ("touchy_spark", "hubs_dir")]
)
def test_business_similarity_planned_from_a_sample_is_complete(
    session, tables, request
):
    data_dir = request.getfixturevalue(tables)
    actual = collect_sorted_rows(
        similarity.approx_business_similarity(
            request.getfixturevalue(session), data_dir
        )
    )
    assert actual == sorted(
        fetch_sql_rows(data_dir, similarity.BUSINESS_SIMILARITY_SQL)
    )


def test_approx_co_rated_recommendations_match_exact_results(touchy_spark, hubs_dir):
    exact_sql = f"SELECT request_id, rank, business_id, score FROM ({recommendations.CO_RATED_SQL}) ORDER BY 1, 2"
    assert collect_sorted_rows(
        recommendations.approx_recommend_co_rated(touchy_spark, hubs_dir)
    ) == fetch_sql_rows(hubs_dir, exact_sql)


@pytest.mark.parametrize(
    "examples",
    [
        [],
        [(1, 1.0, 2.0), (2, 3.0, 1.0)],
        [(n % 3, n / 7, 2 * n / 7 + 1) for n in range(9)],
        [(n, 4.1, n / 3) for n in range(9)],
    ],
    ids=["none", "too few", "collinear", "constant"],
)
def test_blend_weights_are_null_when_not_unique(spark, examples):
    predictions_df = create_df(
        spark,
        examples,
        "rating int, user_based_prediction double, business_based_prediction double",
    )
    assert collect_sorted_rows(fit_blend_weights(predictions_df)) == [
        (len(examples), None, None, None)
    ]
