"""Test that small writes and single requests match a full rebuild while scanning only a fraction of the dataset."""

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh import Store, StoredDataset, configure, schemas, settings
from tastemesh.operators.joins import lookup_table
from tastemesh.operators.user_similarity import NeighborRule
from tastemesh.plans import serve, similarity
from tastemesh.plans.delivery import BatchLoader, cluster_ratings
from tastemesh.queries import inputs
from tastemesh.session import run_concurrently
from tests import hubs, village
from tests.support import counting_rows, create_df, collect_sorted_rows

NUM_USERS = 60_000


def read_user_tables(store: Store) -> list[list[tuple]]:
    return [
        collect_sorted_rows(store.read(name).drop("last_updated"))
        for name in ("user_similarity", schemas.USER_NEIGHBORS)
    ]


def rebuilt(store: Store) -> Store:
    snapshot = store.snapshot()
    similarity.rebuild_users(snapshot, similarity.get_stored_rule(store))
    return snapshot


def digest(df: DataFrame) -> tuple:
    return tuple(
        df.drop("last_updated").selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
    )


def test_incremental_updates_match_rebuild_with_hot_businesses_and_users(
    spark, hubs_dir
):
    def assert_matches_rebuild(rule: NeighborRule, max_lookup_ids: int) -> None:
        session = configure(spark.newSession())
        rng = random.Random(max_lookup_ids)
        limits = {
            settings.LONG_HISTORY_THRESHOLD: 12,
            settings.HOT_KEY_THRESHOLD: 20,
            settings.MAX_LOOKUP_IDS: max_lookup_ids,
        }
        for setting, value in limits.items():
            session.conf.set(setting.key, value)
        store = inputs.create_loaded_store(session, hubs_dir)
        run_concurrently(
            session,
            lambda: similarity.rebuild_users(store, rule),
            lambda: cluster_ratings(store),
        )

        def write_batch(batch_name: str, count: int) -> None:
            user_ids = hubs.USERS[:3] * 5 + hubs.USERS + ["new"] * 9
            business_ids = hubs.BUSINESSES[:4] * 8 + hubs.BUSINESSES
            rating_rows = [
                (
                    rng.choice(business_ids),
                    rng.choice(user_ids),
                    rng.choice(hubs.STARS),
                    0,
                )
                for _ in range(count)
            ]
            BatchLoader(store, batch_name).add_ratings(
                village.rows(session, [*rating_rows, ("b00", "000", count, 0)])
            )

        write_batch("never refreshed by itself", 30)
        for batch_index, count in enumerate([90, 12]):
            write_batch(f"batch {batch_index}", count)
            similarity.apply_pending_ratings(store, by_deltas=True)
        assert read_user_tables(store) == read_user_tables(rebuilt(store))

    run_concurrently(
        spark,
        lambda: assert_matches_rebuild(NeighborRule(3, 0.8), 1000),
        lambda: assert_matches_rebuild(NeighborRule(2, 0.3), 3),
    )


@pytest.fixture(scope="module")
def region(spark, tmp_path_factory) -> Store:
    """Build a store of synthetic groups of 10 users and 6 businesses, plus one business rated by every user."""
    business_ids_df = spark.range(NUM_USERS // 10 * 6 + 1).selectExpr(
        "id AS seq", "string(id) AS gmap_id"
    )
    businesses_df = village.records(spark, []).unionByName(
        business_ids_df.withColumn("category", F.array("gmap_id")), True
    )
    ratings_df = spark.range(4 * NUM_USERS).selectExpr(
        "id AS seq",
        "string(if(id % 4 = 0, 0, 1 + id div 40 * 6 + pmod(hash(id), 6))) AS business_id",
        "string(id div 4) AS user_id",
        "1 + pmod(hash(id, 1), 5) AS rating",
        "0L AS timestamp_ms",
    )
    store = Store(spark, str(tmp_path_factory.mktemp("region")))
    BatchLoader(store, "dump").add_all(businesses_df, ratings_df)
    run_concurrently(
        spark, lambda: similarity.rebuild_users(store), lambda: cluster_ratings(store)
    )
    store.publish()
    return store


def test_single_request_reads_one_partition_of_neighbor_lists(spark, region, capsys):
    dataset = StoredDataset(region)
    user_id, neighbor_id = (
        region.read("user_similarity")
        .where("common_rated_items = 3")
        .select(schemas.USER_PAIR_KEY)
        .first()
    )
    neighbors_df = dataset.neighbors_of(
        lookup_table(create_df(spark, [(user_id,)], "user_id string"))
    )
    neighbors_df.explain("formatted")
    assert re.search(
        r"user_neighbors.*\nPartitionFilters: \[.*bucket#\d+ = \d",
        capsys.readouterr().out,
    )
    assert (user_id, neighbor_id) in collect_sorted_rows(
        neighbors_df, "user_id", "neighbor_id"
    )
    with counting_rows(spark) as row_counts:
        neighbors_df.collect()
    assert 0 < row_counts["read"] < 500 < region.read("user_similarity").count() / 100


def test_identical_businesses_are_stored_and_served_without_materializing_pairs(
    spark, tmp_path
):
    num_businesses = 5000
    store = Store(spark, str(tmp_path))
    records = [(f"b{i:04d}", "", ["Restaurant"], 4.0, 1) for i in range(num_businesses)]
    # Each even-numbered user has the next user as a neighbor, who rated one additional business.
    rating_rows = [
        (f"b{10 * (n // 2) + offset:04d}", str(n), 5, 0)
        for n in range(1000)
        for offset in range(3 + n % 2)
    ]
    BatchLoader(store, "dump").add_all(
        village.records(spark, records), village.rows(spark, rating_rows)
    )
    requests_df = create_df(
        spark,
        [(n, str(n), "Restaurant", 2) for n in range(0, 1000, 2)],
        schemas.REQUESTS_SCHEMA,
    )

    def get_recommendations(method: str) -> list[tuple]:
        result_df = serve.recommend(StoredDataset(store), requests_df, method)
        return collect_sorted_rows(
            result_df, "request_id", "business_id", "total_score"
        )

    with counting_rows(spark) as row_counts:
        similarity.rebuild_users(store)
        similarity.rebuild_businesses(store, list_pairs=False)
        hybrid, relational, graph = run_concurrently(
            spark,
            lambda: get_recommendations("hybrid"),
            lambda: get_recommendations("hybrid_relational"),
            lambda: get_recommendations("hybrid_graph"),
        )
    assert (
        row_counts["read"] + row_counts["shuffled"]
        < num_businesses * num_businesses / 20
    )

    def build_expected(*specs) -> list[tuple]:
        return sorted(
            (n, f"b{index_fn(5 * n):04d}", score)
            for n in range(0, 1000, 2)
            for index_fn, score in specs
        )

    assert hybrid == build_expected(
        (lambda start: start + 3, 20.0), (lambda start: 0 if start else 4, 15.0)
    )
    assert relational == build_expected(
        (lambda start: start, 5.0), (lambda start: start + 1, 5.0)
    )
    assert graph == build_expected(
        (lambda start: start + 3, 20.0), (lambda start: start + 4, 15.0)
    )


def test_compact_similarity_matches_rebuild_after_category_updates(
    touchy_spark, hubs_dir
):
    store = inputs.create_scratch_store(touchy_spark)
    updates_df = inputs.read_metadata_updates(touchy_spark, hubs_dir)
    BatchLoader(store, "dump").add_metadata(inputs.metadata(touchy_spark, hubs_dir))
    similarity.rebuild_businesses(store, list_pairs=False)
    # The first batch pushes more categories over the large-category threshold; the second does not.
    for batch_name, batch_df in {
        "many": updates_df,
        "one": village.records(touchy_spark, [("b09", "", ["Bar", "?"])]),
    }.items():
        similarity.refresh_business_pairs(
            store, BatchLoader(store, batch_name).add_metadata(batch_df)
        )
    refreshed_pairs = collect_sorted_rows(
        StoredDataset(store).business_links.spelled_out()
    )
    assert store.read("business_similarity").isEmpty()
    similarity.rebuild_businesses(store, memberships=StoredDataset(store).memberships)
    assert refreshed_pairs == collect_sorted_rows(
        store.read("business_similarity").drop("last_updated")
    )
