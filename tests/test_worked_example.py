"""Check similarity, recommendations and refreshes against hand-calculated values."""

import pytest

from tastemesh import NeighborRule, Store, StoredDataset
from tastemesh.operators.prepare import get_distinct_users
from tastemesh.plans import similarity
from tastemesh.plans.delivery import BatchLoader
from tastemesh.plans.serve import recommend, recommend_one
from tests import village
from tests.support import create_df, collect_sorted_rows

PAIR_COLUMNS = ["user_id_1", "user_id_2", "similarity_score", "common_rated_items"]
LATER_RATINGS = [("b2", "u4", 4, 1), ("b3", "u4", 1, 1), ("b2", "u2", 1, 1)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    store = Store(spark, str(tmp_path_factory.mktemp("village")))
    BatchLoader(store, "dump").add_all(village.records(spark), village.rows(spark))
    similarity.rebuild_users(store)
    similarity.rebuild_businesses(store)
    store.publish()
    return store.root


@pytest.fixture
def store(spark, root) -> Store:
    """Return a store that tests may modify but must not publish."""
    return Store(spark, root)


def test_user_similarity(store):
    expected = [
        ("u1", "u2", 0.9942, 3),
        ("u1", "u3", 0.7131, 3),
        ("u2", "u3", 0.8136, 4),
    ]
    assert collect_sorted_rows(store.read("user_similarity"), *PAIR_COLUMNS) == expected
    similarity.rebuild_users(store, NeighborRule(min_similarity=0.9))
    assert (
        collect_sorted_rows(store.read("user_similarity"), *PAIR_COLUMNS)
        == expected[:1]
    )


def test_business_similarity(store):
    scores = {
        (id_1, id_2): score
        for id_1, id_2, score, *_ in collect_sorted_rows(
            store.read("business_similarity")
        )
    }
    assert len(scores) == 16
    assert (scores["b3", "b6"], scores["b1", "b4"], scores["b1", "b2"]) == (
        1.0,
        0.66666667,
        0.33333333,
    )
    assert ("b4", "b8") not in scores


@pytest.mark.parametrize(
    ("method", "figure", "expected"),
    [
        ("co_rated", "score", {"b4": 2, "b8": 2}),
        (
            "popular_listed",
            "avg_rating",
            {"b6": 5.0, "b1": 4.5, "b3": 4.5, "b8": 4.2, "b2": 4.0, "b4": 3.5},
        ),
        (
            "popular_live",
            "total_ratings",
            {"b3": 3, "b4": 2, "b2": 3, "b8": 2, "b1": 4},
        ),
        ("user_based", "weighted_score", {"b4": 7.1103, "b8": 1.9884}),
        ("hybrid", "total_score", {"b4": 14.11030001, "b6": 9.0, "b8": 7.15506664}),
        (
            "hybrid_relational",
            "total_score",
            {"b4": 7.1103, "b2": 4.16666665, "b3": 4, "b1": 3.49999999, "b8": 1.9884},
        ),
        (
            "hybrid_graph",
            "total_score",
            {"b6": 9.0, "b4": 7.1103, "b8": 4.65506664, "b5": 2.5},
        ),
    ],
)
def test_single_request_returns_expected_ranking(store, method, figure, expected):
    recommendations = recommend_one(
        StoredDataset(store), "u1", "Restaurant", method=method
    ).collect()
    assert [(row.business_id, row[figure]) for row in recommendations] == list(
        expected.items()
    )


def test_fallback_applies_only_to_requests_without_results(spark, store):
    request_rows = [
        (1, "u1", "Restaurant", 3),
        (2, "u5", "Restaurant", 1),
        (3, None, "Bar", 2**31 - 1),
        (4, "u1", "Spa", 3),
    ]
    requests_df = create_df(
        spark,
        request_rows,
        "request_id long, user_id string, category string, max_results int",
    )
    assert collect_sorted_rows(
        recommend(StoredDataset(store), requests_df),
        "request_id",
        "rank",
        "business_id",
        "source",
    ) == [
        (1, 1, "b4", "co_rated"),
        (1, 2, "b8", "co_rated"),
        (2, 1, "b6", "fallback"),
        (3, 1, "b5", "fallback"),
        (3, 2, "b1", "fallback"),
        (3, 3, "b4", "fallback"),
    ]


def test_single_request_for_anonymous_user_uses_fallback(store):
    assert collect_sorted_rows(
        recommend_one(StoredDataset(store), None, "Bar", 1), "business_id", "source"
    ) == [("b5", "fallback")]
    assert recommend_one(StoredDataset(store), "u1", "Bar", 0).isEmpty()


def test_user_refresh_matches_rebuild_and_preserves_unaffected_pairs(spark, store):
    built_at = store.read("user_similarity").first().last_updated
    written_df = BatchLoader(store, "later").add_ratings(
        village.rows(spark, LATER_RATINGS)
    )
    similarity.refresh_user_pairs(store, get_distinct_users(written_df))
    refreshed_pairs = collect_sorted_rows(
        store.read("user_similarity"), *PAIR_COLUMNS, "last_updated"
    )
    assert [row[:4] for row in refreshed_pairs] == [
        ("u1", "u2", 0.9643, 3),
        ("u1", "u3", 0.7131, 3),
        ("u1", "u4", 0.7671, 3),
        ("u2", "u3", 0.6651, 4),
        ("u2", "u4", 0.5870, 4),
        ("u3", "u4", 0.9562, 3),
    ]
    assert [row[:2] for row in refreshed_pairs if row[4] == built_at] == [("u1", "u3")]


def test_one_sided_refresh_leaves_stale_pairs(spark, store):
    written_df = BatchLoader(store, "later").add_ratings(
        village.rows(spark, LATER_RATINGS)
    )
    similarity.refresh_lower_id_pairs(store, get_distinct_users(written_df))
    assert collect_sorted_rows(store.read("user_similarity"), *PAIR_COLUMNS) == [
        ("u1", "u2", 0.9942, 3),
        ("u1", "u3", 0.7131, 3),
        ("u2", "u3", 0.6651, 4),
        ("u2", "u4", 0.5870, 4),
    ]


def test_business_refresh_matches_rebuild(spark, store):
    built_at = store.read("business_similarity").first().last_updated
    updates_df = village.records(
        spark, [("b3", "Cedar Diner", ["Takeout", "Deli"], 4.5, 120)]
    )
    similarity.refresh_business_pairs(
        store, BatchLoader(store, "later").add_metadata(updates_df)
    )
    refreshed_pairs = collect_sorted_rows(store.read("business_similarity"))
    assert all((row[4] == built_at) == ("b3" not in row) for row in refreshed_pairs)
    similarity.rebuild_businesses(store)
    assert [row[:4] for row in refreshed_pairs] == [
        row[:4] for row in collect_sorted_rows(store.read("business_similarity"))
    ]


def test_upsert_pairs_is_idempotent(spark, store):
    original_pairs = collect_sorted_rows(store.read("business_similarity"))
    schema = "business_id_1 string, business_id_2 string, similarity_score double, common_categories int"
    updates_df = create_df(spark, [("b1", "b2", 0.5, 2), ("b7", "b8", 0.4, 1)], schema)
    expected = [("b1", "b2", 0.5, 2, 7), *original_pairs[1:], ("b7", "b8", 0.4, 1, 7)]
    for _ in range(2):
        similarity.upsert_pairs(store, "business_similarity", updates_df, as_of_ms=7)
        assert collect_sorted_rows(store.read("business_similarity")) == expected
