"""Tests for disk usage and scratch table cleanup in large jobs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tastemesh import configure
from tastemesh.plans import delivery, similarity
from tastemesh.queries import inputs, recommendations
from tastemesh.recommend import co_rated
from tastemesh.session import get_shared_dir
from tastemesh.sources.store import Store
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def session(spark):
    return configure(spark.newSession())


def list_scratch_tables(spark) -> set[Path]:
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    return {*shared_dir.glob("rdd-*"), *shared_dir.glob("table-*")}


def test_rebuilds_retain_only_stored_tables_and_rating_statistics(
    session, hubs_dir, monkeypatch
):
    store = inputs.create_loaded_store(session, hubs_dir)
    matrix = similarity.stored_matrix(store)
    _ = matrix.places, matrix.prolific_users
    monkeypatch.setattr(similarity, "stored_matrix", lambda _: matrix)
    tables_before = list_scratch_tables(session)
    similarity.rebuild_users(store)
    similarity.rebuild_businesses(store, list_pairs=False)
    assert list_scratch_tables(session) <= tables_before
    assert store.read("user_neighbors").count() > 0


def test_random_ids_compress_to_about_half_their_size(session, tmp_path):
    num_rows = 500_000
    store = Store(session, str(tmp_path))
    ids_df = session.range(num_rows).selectExpr("md5(string(id)) AS user_id")
    store.replace("plain", ids_df)
    store.replace_clustered("clustered", ids_df, "user_id", row_count=num_rows)
    for table in ("plain", "clustered"):
        assert (
            sum(file.stat().st_size for file in (tmp_path / table).rglob("*.parquet"))
            < 20 * num_rows
        )
    lookup_keys_df = session.range(7, 8).selectExpr("md5(string(id)) AS user_id")
    assert collect_sorted_rows(
        store.read("clustered", near=lookup_keys_df)
    ) == collect_sorted_rows(lookup_keys_df)


def test_many_co_raters_are_scored_in_batches(session, hubs_dir, monkeypatch):
    for name, value in {"linksAtOnce": 10, "longHistory": 12, "crowdSize": 20}.items():
        session.conf.set(f"spark.tastemesh.{name}", value)
    user_batches = []
    original_score_fn = co_rated._for_many_users
    monkeypatch.setattr(
        co_rated,
        "_for_many_users",
        lambda batch, *args: user_batches.append(collect_sorted_rows(batch.users))
        or original_score_fn(batch, *args),
    )
    recommendations_df = recommendations.recommend_with_live_fallback(session, hubs_dir)
    assert_matches_sql(
        recommendations_df, hubs_dir, recommendations.CO_RATED_OR_LIVE_SQL
    )
    users = [user for batch in user_batches for user in batch]
    assert len(set(users)) == len(users) > max(map(len, user_batches))


def test_large_request_batch_does_not_materialize_ratings_with_long_ids(
    session, hubs_dir
):
    session.conf.set("spark.tastemesh.manyRequests", 1)
    dataset = inputs.dataset(session, hubs_dir)
    encoded_dataset, id_mapping = dataset.with_short_ids(
        inputs.requests(session, hubs_dir)
    )
    assert id_mapping and not {"ratings", "memberships"} & vars(dataset).keys()
    assert collect_sorted_rows(
        id_mapping.restore(encoded_dataset.ratings)
    ) == collect_sorted_rows(dataset.ratings)


def test_id_encoding_materializes_only_id_mappings_records_and_ratings(
    session, hubs_dir
):
    session.conf.set("spark.tastemesh.manyRequests", 1)
    tables_before = list_scratch_tables(session)
    encoded_dataset, id_mapping = inputs.dataset(session, hubs_dir).with_short_ids(
        inputs.requests(session, hubs_dir)
    )
    assert (
        len(list_scratch_tables(session) - tables_before) == len(id_mapping.tables) + 2
    )
    assert (
        encoded_dataset.ratings.join(encoded_dataset.businesses, "business_id").count()
        == encoded_dataset.ratings.count()
        > 0
    )


def test_clustering_large_ratings_table_does_not_inflate_file_size(session, tmp_path):
    num_rows = 400_000
    store = Store(session, str(tmp_path))
    columns = (
        "md5(string(id)) AS user_id",
        "md5(string(-id)) AS business_id",
        "4 AS rating",
    )
    store.replace("ratings", session.range(num_rows).selectExpr(*columns))
    delivery.cluster_ratings(store)
    for table in ("ratings", delivery.RATINGS_BY_BUSINESS):
        assert (
            sum(
                file.stat().st_size
                for file in Path(store.folder(table)).rglob("*.parquet")
            )
            < 42 * num_rows
        )
