"""Tests for shuffle volume, partitioning and batching on large inputs."""

import pytest
from pyspark.sql import functions as F

from tastemesh import configure
from tastemesh.operators import prepare, user_similarity
from tastemesh.operators.business_similarity import business_similarity
from tastemesh.operators.joins import lookup_table
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.profile import get_favorite_categories, rating_totals
from tastemesh.plans.delivery import BatchLoader
from tastemesh.queries import exploration, loading, recommendations, similarity
from tastemesh.recommend import user_based
from tastemesh.sources.store import Store
from tests.support import (
    assert_matches_sql,
    counting_rows,
    create_df,
    collect_sorted_rows,
)

NUM_USERS = 300
NUM_PAIRS = NUM_USERS * (NUM_USERS - 1) // 2


@pytest.fixture
def session(spark):
    return configure(spark.newSession())


def create_overlapping_ratings(spark):
    """Create identical 1-4 star ratings of four businesses per user, plus single-rating users who skew the first."""
    overlapping_df = spark.range(4 * NUM_USERS).selectExpr(
        "string(id div 4)", "string(id % 4)", "int(id % 4 + 1)"
    )
    single_ratings_df = spark.range(NUM_USERS, 2 * NUM_USERS).selectExpr(
        "string(id)", "'0'", "5"
    )
    return overlapping_df.union(single_ratings_df).toDF(
        "user_id", "business_id", "rating"
    )


def test_aligned_ratings_are_collected_without_shuffling_pairs(session):
    with counting_rows(session) as row_counts:
        pairs_df = user_similarity.collect_aligned_ratings(
            RatingMatrix(create_overlapping_ratings(session))
        )
        actual = collect_sorted_rows(
            pairs_df.groupBy("ratings_1", "ratings_2").agg(F.count("*"))
        )
    assert actual == [([1, 2, 3, 4], [1, 2, 3, 4], NUM_PAIRS)]
    assert row_counts["shuffled"] < NUM_PAIRS / 4


def test_many_neighbor_links_are_scored_in_batches(session, hubs_dir, monkeypatch):
    session.conf.set("spark.tastemesh.linksAtOnce", 10)
    session.conf.set("spark.tastemesh.longHistory", 12)
    user_batches = []
    original_score_fn = user_based.user_scores
    monkeypatch.setattr(
        user_based,
        "user_scores",
        lambda batch: user_batches.append(collect_sorted_rows(batch.users))
        or original_score_fn(batch),
    )
    recommendations_df = recommendations.recommend_user_based(session, hubs_dir)
    assert_matches_sql(recommendations_df, hubs_dir, recommendations.USER_BASED_SQL)
    users = [user for batch in user_batches for user in batch]
    assert len(set(users)) == len(users) > max(map(len, user_batches))


def test_similarity_is_aggregated_without_shuffling_pairs(session):
    with counting_rows(session) as row_counts:
        pairs_df = user_similarity.user_similarity(
            RatingMatrix(create_overlapping_ratings(session))
        )
        actual = collect_sorted_rows(
            pairs_df.groupBy("similarity_score", "common_rated_items").count()
        )
    assert actual == [(1.0, 4, NUM_PAIRS)]
    assert row_counts["shuffled"] < NUM_PAIRS / 4


def test_large_incremental_update_matches_full_rebuild(session, hubs_dir):
    session.conf.set("spark.tastemesh.manyChanges", 10)
    session.conf.set("spark.tastemesh.longHistory", 12)
    updated_df = similarity.update_user_similarity_by_deltas(session, hubs_dir)
    assert_matches_sql(updated_df, hubs_dir, similarity.UPDATED_USER_SIMILARITY_SQL)


def test_shuffle_partitions_scale_with_input_size(session, tmp_path):
    session.conf.set("spark.tastemesh.bytesPerPartition", 20_000)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")

    def measure_max_users_per_partition(num_users: int) -> int:
        data_dir = tmp_path / str(num_users)
        session.range(3).selectExpr("string(id) AS gmap_id").write.parquet(
            f"{data_dir}/business_meta.parquet"
        )
        session.range(3 * num_users, numPartitions=2).selectExpr(
            "id AS seq",
            "md5(string(id div 3)) AS user_id",
            "string(id % 3) AS business_id",
            "4 AS rating",
        ).write.parquet(f"{data_dir}/raw_ratings.parquet")
        partition_counts = collect_sorted_rows(
            exploration.active_users(session, str(data_dir))
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert sum(count for _, count in partition_counts) == num_users
        return max(count for _, count in partition_counts)

    assert measure_max_users_per_partition(
        16_000
    ) < 2 * measure_max_users_per_partition(2000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 1)
    assert measure_max_users_per_partition(4000) == 4000


def test_rating_validation_avoids_shuffle_when_businesses_exceed_broadcast_limit(
    session,
):
    session.conf.set("spark.tastemesh.broadcastBytes", 500)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    known_businesses_df = session.range(98).selectExpr("string(id) AS business_id")
    ratings_df = session.range(50_000, numPartitions=4).selectExpr(
        "string(id) AS user_id",
        "string(nullif(id % 100, 99)) AS business_id",
        "4 AS rating",
    )
    with counting_rows(session) as row_counts:
        reason_counts = collect_sorted_rows(
            prepare.add_rejection_reason(ratings_df, known_businesses_df)
            .groupBy("reason")
            .count()
        )
        assert (
            prepare.filter_valid_ratings(ratings_df, known_businesses_df).count()
            == 49_000
        )
    assert reason_counts == [
        (None, 49_000),
        ("business_null", 500),
        ("business_unknown", 500),
    ]
    assert row_counts["shuffled"] < 5000


def test_candidate_ratings_are_computed_only_once(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    changed_users_df = lookup_table(create_df(session, [("7",)], "user_id string"))
    pruned_matrix = RatingMatrix(create_overlapping_ratings(session)).within_reach(
        changed_users_df, min_common=3
    )
    with counting_rows(session) as row_counts:
        assert len(collect_sorted_rows(pruned_matrix.ratings)) == 5 * NUM_USERS
    assert row_counts["shuffled"] == 0


def test_recomputation_merges_upserted_ratings_only_once(
    session, hubs_dir, monkeypatch
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    matrices = []
    original_similarity_fn = user_similarity.user_similarity
    monkeypatch.setattr(
        user_similarity,
        "user_similarity",
        lambda matrix: matrices.append(matrix) or original_similarity_fn(matrix),
    )
    assert_matches_sql(
        similarity.upsert_similarity(session, hubs_dir),
        hubs_dir,
        similarity.MERGED_SIMILARITY_SQL,
    )
    with counting_rows(session) as row_counts:
        assert collect_sorted_rows(matrices[0].ratings)
    assert row_counts["shuffled"] == 0


def test_refresh_for_many_changed_users_scans_stored_ratings_once(session, tmp_path):
    session.conf.set("spark.tastemesh.smallRefresh", 1)
    create_overlapping_ratings(session).write.parquet(str(tmp_path / "ratings"))
    rows_scanned = session.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda user: rows_scanned.add(1) or user, "string"
    ).asNondeterministic()
    ratings_df = session.read.parquet(str(tmp_path / "ratings")).withColumn(
        "user_id", counting_udf("user_id")
    )
    changed_users_df = lookup_table(
        create_df(session, [("7",), ("8",)], "user_id string")
    )
    pairs_df = user_similarity.compute_pairs_for_users(
        RatingMatrix(ratings_df),
        user_similarity.DEFAULT_NEIGHBOR_RULE,
        changed_users_df,
    )
    assert pairs_df.count() == 2 * NUM_USERS - 3
    assert rows_scanned.value == 5 * NUM_USERS


def test_upsert_report_shuffles_unchanged_ratings_once(session, hubs_dir):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    report_df = loading.upsert_ratings(session, hubs_dir)
    with counting_rows(session) as row_counts:
        changes = [row.change for row in report_df.collect()]
    unchanged_count = changes.count("kept")
    assert row_counts["shuffled"] <= unchanged_count + 5 * (
        len(changes) - unchanged_count
    )
    assert_matches_sql(report_df, hubs_dir, loading.MERGED_RATINGS_SQL)


def test_read_after_small_upsert_does_not_shuffle(session, tmp_path):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    store = Store(session, str(tmp_path))
    store.replace("scores", session.range(20_000).selectExpr("id", "0 AS score"))
    store.upsert(
        "scores", ["id"], session.range(19_900, 20_100).selectExpr("id", "1 AS score")
    )
    with counting_rows(session) as row_counts:
        scores = collect_sorted_rows(store.read("scores"))
    assert scores == [(n, int(n >= 19_900)) for n in range(20_100)]
    assert row_counts["shuffled"] == 0


def test_upsert_above_broadcast_limit_does_not_shuffle_stored_ratings(
    session, tmp_path
):
    def create_ratings_df(start: int, end: int, rating: int):
        id_exprs = (
            "id AS seq",
            "md5(string(id % 100)) AS user_id",
            "string(id div 100) AS business_id",
        )
        return session.range(start, end).selectExpr(
            *id_exprs, f"{rating} AS rating", "xxhash64(id) >>> 24 AS timestamp_ms"
        )

    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    store = Store(session, str(tmp_path))
    known_businesses_df = session.range(600).selectExpr("string(id) AS business_id")
    BatchLoader(store, "dump").add_ratings(
        create_ratings_df(0, 50_000, 1), known=known_businesses_df
    )
    session.conf.set("spark.tastemesh.broadcastBytes", 16_000)
    with counting_rows(session) as row_counts:
        upserted_df = BatchLoader(store, "later").add_ratings(
            create_ratings_df(49_500, 50_500, 5), known=known_businesses_df
        )
        stored_rows = collect_sorted_rows(store.read("ratings"), "seq", "rating")
    assert stored_rows == [(n, 1 if n < 49_500 else 5) for n in range(50_500)]
    assert collect_sorted_rows(upserted_df.groupBy("previous_rating").count()) == [
        (None, 500),
        (1, 500),
    ]
    assert row_counts["shuffled"] < 20_000


def test_lower_id_refresh_returns_pairs_without_shuffle(session, hubs_dir):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    session.conf.set("spark.tastemesh.smallRefresh", 1)
    session.conf.set("spark.tastemesh.longHistory", 12)
    pairs_df = similarity.refresh_user_similarity_lower_id(session, hubs_dir)
    with counting_rows(session) as row_counts:
        assert_matches_sql(pairs_df, hubs_dir, similarity.LOWER_ID_REFRESH_SQL)
    assert row_counts["shuffled"] == 0


def test_businesses_sharing_narrow_categories_are_scored_without_shuffling_pairs(
    session,
):
    shops_df = session.range(300).selectExpr(
        "string(id div 3) AS business_id", "string(id % 3) AS category"
    )
    malls_df = session.range(16).selectExpr(
        "concat('mall ', id div 8) AS business_id", "string(id % 8) AS category"
    )
    session.conf.set("spark.tastemesh.manyCategories", 3)
    with counting_rows(session) as row_counts:
        pairs_df = business_similarity(shops_df.union(malls_df))
        actual = collect_sorted_rows(
            pairs_df.groupBy("similarity_score", "common_categories").count()
        )
    assert actual == [(0.375, 3, 200), (1.0, 3, 4950), (1.0, 8, 1)]
    assert row_counts["shuffled"] < 2500


def test_hot_business_ratings_are_not_exploded_before_shuffle_by_user(session):
    session.conf.set("spark.tastemesh.longHistory", 2)
    membership_rows = [("hub", f"kind {n:02}") for n in range(16)] + [
        ("inn", "kind 07"),
        ("pub", "kind 07"),
    ]
    memberships_df = create_df(
        session, membership_rows, "business_id string, category string"
    )
    non_hub_ratings_df = create_df(
        session,
        [("0", "inn"), ("0", "pub"), ("1", "inn")],
        "user_id string, business_id string",
    )
    ratings_df = non_hub_ratings_df.union(
        session.range(2000).selectExpr("string(id)", "'hub'")
    )
    with counting_rows(session) as row_counts:
        actual = collect_sorted_rows(
            get_favorite_categories(ratings_df, memberships_df)
            .groupBy("category", "rating_count")
            .count()
        )
    assert actual == [("kind 00", 1, 1998), ("kind 07", 2, 1), ("kind 07", 3, 1)]
    assert row_counts["shuffled"] < 3 * 2000
