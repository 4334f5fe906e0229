"""End-to-end tests for loads, subsets, the pipeline and the CLI, from input files to stored tables."""

import pytest

from tastemesh import Store
from tastemesh.cli import main
from tastemesh.plans import similarity
from tastemesh.plans.delivery import BatchLoader
from tastemesh.plans.experiment import run_experiment
from tastemesh.plans.subsets import create_subsets_from_files
from tastemesh.recommend.demand import create_single_request
from tastemesh.schemas import DATASET_TABLES
from tests import village
from tests.support import collect_sorted_rows

RATING_COLUMNS = ["user_id", "business_id", "rating"]


@pytest.fixture
def files(tmp_path) -> tuple[str, str]:
    return village.write_files(tmp_path)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "dataset"))


def contents(store: Store) -> dict[str, list[tuple]]:
    published_store = Store(store.spark, store.root)
    return {
        name: collect_sorted_rows(published_store.read(name)) for name in DATASET_TABLES
    }


def test_experiment_reports_every_recommender(spark, tmp_path):
    request_df = create_single_request(spark, "u1", "Restaurant")
    report_df = run_experiment(
        village.records(spark),
        village.rows(spark),
        request_df,
        str(tmp_path),
        sizes=[2, 100],
    )
    assert (
        report_df.where(
            "subset_size = 2 AND businesses <= 2 AND user_pairs = 0"
        ).count()
        == 4
    )
    count_columns = [
        "businesses",
        "ratings",
        "user_pairs",
        "answered_requests",
        "recommendations",
    ]
    assert collect_sorted_rows(
        report_df.where("subset_size = 100"), "recommender", *count_columns
    ) == [
        ("co_rated", 7, 16, 3, 1, 2),
        ("hybrid", 7, 16, 3, 1, 2),
        ("popular_listed", 7, 16, 3, 1, 5),
        ("user_based", 7, 16, 3, 1, 2),
    ]


def test_cli_produces_recommendation_from_input_files(store, files, capsys):
    dataset_args = ["--dataset", store.root]
    input_args = ["--ratings", files[0], "--metadata", files[1]]
    assert main(["validate", *input_args]) == 0
    assert main(["load", *dataset_args, "--load"]) == 1
    assert main(["load", *dataset_args, "--clear", "--schema"]) == 0
    assert main(["load", *dataset_args, "--load", *input_args]) == 0
    assert main(["similarity", *dataset_args, "--only", "users"]) == 0
    request_args = ["--user", "u1", "--category", "Bar", "--limit", "1"]
    assert (
        main(["recommend", *dataset_args, *request_args, "--method", "user_based"]) == 0
    )
    assert "|b4         |Dune Bistro  |7.1103 " in capsys.readouterr().out


@pytest.mark.parametrize("streamed", [False, True])
def test_cli_ingests_generated_ratings_into_clustered_dataset(
    spark, store, files, tmp_path, streamed
):
    BatchLoader(store, "dump").add_all(village.records(spark), village.rows(spark))
    similarity.rebuild_users(store)
    store.publish()
    dataset_args = ["--dataset", store.root]
    output_dir = str(tmp_path / "generated")
    assert main(["cluster", *dataset_args, "--buckets", "5"]) == 0
    assert (
        main(
            [
                "generate",
                "--ratings",
                files[0],
                "--metadata",
                files[1],
                "--output",
                output_dir,
                "--size",
                "12",
            ]
        )
        == 0
    )
    generated_dir = Store(spark, output_dir).folder("generated_ratings_csv")
    stream_args = [
        "stream",
        "user-similarity",
        "--checkpoint",
        str(tmp_path / "progress"),
        "--rows-per-batch",
        "7",
    ]
    assert (
        main(
            [
                *(
                    [*stream_args, "--writes-csv"]
                    if streamed
                    else ["apply", "--ratings"]
                ),
                generated_dir,
                *dataset_args,
            ]
        )
        == 0
    )

    final_store = Store(spark, store.root)
    refreshed_rows = collect_sorted_rows(
        final_store.read("user_similarity").drop("last_updated")
    )
    assert (final_store.version, final_store.read("ratings").count()) == (
        4 if streamed else 3,
        16 + 12,
    )
    assert collect_sorted_rows(
        final_store.read("ratings_by_business")
    ) == collect_sorted_rows(final_store.read("ratings"), *RATING_COLUMNS)
    similarity.rebuild_users(final_store)
    assert refreshed_rows == collect_sorted_rows(
        final_store.read("user_similarity").drop("last_updated")
    )
