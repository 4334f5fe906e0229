"""Test scalability guarantees for broadcasts, skewed keys and temporary storage."""

import random
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tastemesh import DerivedDataset, configure, settings
from tastemesh.operators.business_similarity import business_links, nearest_neighbors
from tastemesh.operators.co_raters import count_co_raters
from tastemesh.operators.joins import lookup_table, lookup_table_or_none, tiled_join
from tastemesh.operators.ranking import join_top_ranked, top_k, top_k_variable_depth
from tastemesh.operators.user_similarity import user_similarity
from tastemesh.plans.serve import recommend
from tastemesh.session import (
    LoopCheckpointer,
    materialize,
    materialize_in_loop,
    materialize_with_metrics,
    get_shared_dir,
)
from tests.support import create_df, collect_sorted_rows

NUM_BUSINESSES = 30_000


@pytest.fixture
def session(spark):
    return configure(spark.newSession())


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_lookup_over_broadcast_limit_uses_skew_join(session, capsys):
    facts_df = session.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = facts_df.groupBy("key").count()
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    for key, value in options.items():
        session.conf.set(key, value)

    def get_join_plan() -> str:
        return get_final_plan(
            facts_df.join(lookup_table(counts_df), "key").agg(
                F.max("text"), F.sum("count")
            ),
            capsys,
        )

    assert "BroadcastHashJoin" in get_join_plan()
    session.conf.set(settings.BROADCAST_BYTES.key, 100_000)
    assert "SortMergeJoin(skew=true)" in get_join_plan()


@pytest.mark.parametrize("keep", [materialize, materialize_in_loop])
def test_metrics_are_collected_during_materialization(spark, keep):
    ids_df = spark.range(100, numPartitions=7).distinct()
    result_df, count, max_id = materialize_with_metrics(
        ids_df.orderBy("id"), F.count("*"), F.max("id"), keep=keep
    )
    assert (result_df.count(), count, max_id) == (100, 100, 99)
    for empty_df in (ids_df.limit(0), ids_df.join(ids_df.where("id < 0"), "id")):
        result_df, count, max_id = materialize_with_metrics(
            empty_df, F.count("*"), F.max("id"), keep=keep
        )
        assert (result_df.count(), count, max_id) == (0, 0, None)


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr("tastemesh.session.OBSERVATION_WAIT_SECONDS", 0)
    assert materialize_with_metrics(spark.range(100), F.count("*"), F.max("id"))[
        1:
    ] == (100, 99)


def test_loop_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = LoopCheckpointer()
    first_df = checkpointer(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in first_df.inputFiles()]
    assert all(file.exists() for file in files)
    assert collect_sorted_rows(checkpointer(first_df.where("id > 0"))) == [(1,), (2,)]
    assert not any(file.exists() for file in files)


def test_lookup_with_all_null_row_is_not_empty(spark):
    assert lookup_table_or_none(create_df(spark, [], "key string")) is None
    assert collect_sorted_rows(
        lookup_table_or_none(create_df(spark, [(None,)], "key string"))
    ) == [(None,)]


def test_tiled_join_distributes_hot_key_across_partitions(session):
    session.conf.set(settings.TILE_ROWS.key, 50)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    df = create_df(session, [(i, "hot") for i in range(600)], "id int, key string")
    joined_df = tiled_join(df, df, ["key"], "id", F.lit(600))
    pairs_df = joined_df.select("a.id", "b.id", F.spark_partition_id().alias("task"))
    partition_sizes = [count for _, count in pairs_df.groupBy("task").count().collect()]
    assert (
        sum(partition_sizes)
        == pairs_df.toDF("a", "b", "task").select("a", "b").distinct().count()
        == 600 * 600
    )
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_small_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    ranked_df = top_k(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 3
    )
    assert "row_number(), 3, Partial" in get_final_plan(ranked_df, capsys)


def test_one_large_depth_preserves_partial_limit_for_other_keys(spark, capsys):
    df = spark.range(3000).withColumn("key", F.col("id") % 2)
    ranked_df = top_k_variable_depth(
        df,
        ["key"],
        ["id"],
        create_df(spark, [(0, 3), (1, 10**9)], "key long, depth int"),
        10**9,
    )
    assert "row_number(), 1000, Partial" in get_final_plan(ranked_df, capsys)
    assert collect_sorted_rows(ranked_df.where("key = 1"), "rank", "id") == [
        (n + 1, 2 * n + 1) for n in range(1500)
    ]


def test_tiling_links_all_shapes_sharing_a_large_category(session):
    for setting, value in {
        settings.LARGE_CATEGORY_THRESHOLD: 1,
        settings.TILE_ROWS: 50,
        settings.SHUFFLE_PARTITIONS: 16,
    }.items():
        session.conf.set(setting.key, value)
    memberships = [
        (f"b{n}", category)
        for n in range(600)
        for category in ("Restaurant", f"c{n // 2}")
    ]
    links_df = business_links(
        create_df(session, memberships, "business_id string, category string")
    ).blocks.links
    assert collect_sorted_rows(links_df.groupBy("similarity_score").count()) == [
        (0.33333333, 300 * 299),
        (1.0, 300),
    ]


@pytest.mark.parametrize("k", [40, 1200])
def test_both_top_k_strategies_match_full_sort(session, k):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [(rng.choice("aaaabc"), value) for value in rng.sample(range(10**6), 2500)]
    groups = groupby(sorted(rows), key=lambda row: row[0])
    expected = [
        (*row, rank)
        for _, group in groups
        for rank, row in enumerate(group, start=1)
        if rank <= k
    ]
    assert (
        collect_sorted_rows(
            top_k(
                create_df(session, rows, "key string, value int"), ["key"], ["value"], k
            )
        )
        == expected
    )


def test_join_top_ranked_applies_per_request_depth(spark):
    ranked_df = spark.range(1, 301).selectExpr("string(null) AS key", "int(id) AS rank")
    depths = [-1, 0, 1, 15, 16, 17, 256, 10**9]
    requests_df = create_df(
        spark, [(n, None, n) for n in depths], "taker int, key string, depth int"
    )
    result_df = (
        join_top_ranked(requests_df, ranked_df, ["key"])
        .groupBy("taker")
        .agg(F.count("*"), F.max("rank"))
    )
    assert collect_sorted_rows(result_df) == [
        (n, min(n, 300), min(n, 300)) for n in depths if n > 0
    ]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(scope="module")
def lopsided(spark) -> DerivedDataset:
    """Build a skewed dataset: all users rated business 0, one user rated everything, and there is only one category.

    Enumerating the pairs for any of these hot keys would produce about a billion rows.
    """
    ids_df = spark.range(1, NUM_BUSINESSES)
    businesses_df = spark.range(NUM_BUSINESSES + 1).selectExpr(
        "id AS seq",
        "format_string('%05d', id) AS gmap_id",
        "'' AS name",
        "array('Restaurant') AS category",
        "4d AS avg_rating",
        "1 AS num_of_reviews",
        "'' AS price",
        "0d AS latitude",
        "0d AS longitude",
    )
    pairs_df = ids_df.selectExpr(
        "stack(4, id, 0L, id, id, id, id + 1, 0L, id + 1) AS (rater, rated)"
    )
    ratings_df = pairs_df.union(spark.range(2).selectExpr("0L", "id")).selectExpr(
        "rater * 100000 + rated AS seq",
        "string(rater) AS user_id",
        "format_string('%05d', rated) AS business_id",
        "5 AS rating",
    )
    return DerivedDataset(businesses_df, ratings_df)


def test_counts_co_raters_for_business_rated_by_all_users(spark, lopsided):
    counts_df = count_co_raters(
        lopsided.matrix, spark.range(NUM_BUSINESSES).selectExpr("string(id) AS user_id")
    )
    assert collect_sorted_rows(counts_df.groupBy("co_raters").count()) == [
        (NUM_BUSINESSES - 1, NUM_BUSINESSES)
    ]


def test_refresh_prunes_users_sharing_only_a_hot_business(spark, lopsided):
    changed_users_df = lookup_table(create_df(spark, [("7",)], "user_id string"))
    pruned_matrix = lopsided.matrix.within_reach(changed_users_df, min_common=3)
    assert set(collect_sorted_rows(pruned_matrix.ratings, "user_id")) <= {
        ("0",),
        ("6",),
        ("7",),
        ("8",),
    }
    assert collect_sorted_rows(
        user_similarity(pruned_matrix, touching=changed_users_df)
    ) == [("0", "7", 1.0, 3)]


def test_nearest_neighbors_for_businesses_with_identical_categories(lopsided):
    assert nearest_neighbors(business_links(lopsided.memberships), 2).count() == 2 * (
        NUM_BUSINESSES + 1
    )


@pytest.mark.parametrize(
    ("method", "figure", "best"),
    [("co_rated", "score", 3), ("hybrid", "total_score", 20.0)],
)
def test_batch_recommendations_handle_hot_keys(spark, lopsided, method, figure, best):
    requests_df = spark.range(1, NUM_BUSINESSES).selectExpr(
        "id AS request_id",
        "string(id) AS user_id",
        "'Restaurant' AS category",
        "2 AS max_results",
    )
    assert collect_sorted_rows(
        recommend(lopsided, requests_df, method).groupBy(figure).count()
    ) == [(best, 2 * (NUM_BUSINESSES - 1))]
