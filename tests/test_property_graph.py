"""Validate the graph export with a CSV parser other than Spark's. The edge-case IDs and names are synthetic."""

import csv
from pathlib import Path

import pytest

from tastemesh import Store
from tastemesh.cli import main
from tastemesh.plans import property_graph as graph
from tastemesh.plans import similarity
from tastemesh.plans.delivery import BatchLoader
from tastemesh.sources.files import RefusedInput
from tastemesh.sources.graph_csv import GraphCsvLayout, RelationshipLayout
from tests import village
from tests.support import create_df, collect_sorted_rows

LOADED_AT = 77
GRAPH_LAYOUTS = [*graph.NODES, *graph.RELATIONSHIPS]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("dataset")))
    colliding_id_row = ("b7", "b1", 4, 5)
    BatchLoader(store, "dump", LOADED_AT).add_all(
        village.records(spark),
        village.rows(spark, [*village.RATING_CSV_ROWS, colliding_id_row]),
    )
    similarity.rebuild_users(store)
    similarity.rebuild_businesses(store)
    store.publish()
    return store


@pytest.fixture(scope="module")
def exported(spark, dataset, tmp_path_factory) -> Store:
    root = str(tmp_path_factory.mktemp("graph"))
    assert (
        main(
            [
                "graph",
                "--dataset",
                dataset.root,
                "--output",
                root,
                "--records-per-file",
                "5",
            ]
        )
        == 0
    )
    return Store(spark, root)


def read_header_and_records(
    output_store: Store, layout: GraphCsvLayout
) -> tuple[str, list[tuple]]:
    """Return the header shared by all CSV files of a layout, and their sorted records."""
    headers, records = set(), []
    for path in Path(output_store.folder(layout.name)).glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        headers.add(",".join(header))
        records += map(tuple, rows)
    [header] = headers
    return header, sorted(records)


def test_files_contain_typed_headers_and_stored_properties(exported):
    header, businesses = read_header_and_records(exported, graph.BUSINESS_NODES)
    assert header == (
        "gmap_id:ID(Business),name:string,avg_rating:double,num_of_reviews:int,price:string,latitude:double,"
        "longitude:double,:LABEL"
    )
    assert businesses[0] == ("b1", "Alder Grill", "4.5", "120", "", "", "", "Business")

    header, rated_edges = read_header_and_records(exported, graph.RATED)
    assert header == (
        ":START_ID(User),:END_ID(Business),rating:int,normalized_rating:int,timestamp_ms:long,last_updated:long,:TYPE"
    )
    assert rated_edges[1:] == [
        (*pair, str(rating), str(rating), "1000", str(LOADED_AT), "RATED")
        for *pair, rating in village.RATINGS
    ]
    assert len(list(Path(exported.folder("rated")).glob("*.csv"))) >= 4
    assert read_header_and_records(exported, graph.BELONGS_TO)[1][0] == (
        "b1",
        "Bar",
        "0.5",
        str(LOADED_AT),
        "BELONGS_TO",
    )


def test_similarity_edges_start_at_lower_user_id_or_business_with_more_categories(
    dataset, exported
):
    assert collect_sorted_rows(
        graph.read_graph(exported, graph.SIMILAR_USERS)
    ) == collect_sorted_rows(dataset.read("user_similarity"))
    category_counts = {
        business_id: len(categories or [])
        for business_id, _, categories, *_ in village.BUSINESSES
    }
    stored = collect_sorted_rows(dataset.read("business_similarity"))
    expected = sorted(
        (
            *sorted(row[:2], key=lambda node_id: (-category_counts[node_id], node_id)),
            *row[2:],
        )
        for row in stored
    )
    assert (
        collect_sorted_rows(graph.read_graph(exported, graph.SIMILAR_BUSINESSES))
        == expected
        != stored
    )


def test_degrees_are_computed_per_label_and_include_isolated_nodes(dataset, exported):
    degrees = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            exported.read(graph.DEGREES_TABLE).drop("listed")
        )
    }
    assert degrees["User", "b1"] == (1, 0, 4.0, 0.0)
    assert degrees["User", "u6"] == (0, 0, 0.0, 0.0)
    assert degrees["Business", "b7"] == (0, 2, 0.0, 7.0)
    assert degrees["Category", "Restaurant"] == (0, 6, 0.0, 6.0)
    assert exported.notes["exported_graph"] == {
        "dataset": dataset.root,
        "version": dataset.version,
    }


def test_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, tmp_path
):
    texts = [
        "",
        " ",
        "007",
        " pad ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "#hash",
        "null",
        "\N{BOM}é",
    ]
    texts += ["\n", "a\r\nb", "a\rb", "long\n" * 20_000]
    rows = sorted(
        (text, text, 0.1, 1, None if text else "", -1e-7, None) for text in texts
    )
    schema = ", ".join(
        ["gmap_id string", *map(" ".join, graph.BUSINESS_NODES.properties.items())]
    )
    output_store = Store(spark, str(tmp_path))
    output_store.export(
        graph.BUSINESS_NODES.name,
        lambda path: graph.BUSINESS_NODES.write(create_df(spark, rows, schema), path),
    )
    assert (
        collect_sorted_rows(graph.read_graph(output_store, graph.BUSINESS_NODES))
        == rows
    )
    assert [
        record[:2]
        for record in read_header_and_records(output_store, graph.BUSINESS_NODES)[1]
    ] == [row[:2] for row in rows]


def test_compact_similarity_exports_same_graph_and_replaces_previous_export(
    touchy_spark, dataset, tmp_path
):
    output_store = Store(touchy_spark, str(tmp_path))
    source_store = Store(touchy_spark, dataset.root)
    expected = collect_sorted_rows(graph.export_graph(source_store, output_store))
    similarity.rebuild_businesses(source_store, list_pairs=False)
    assert "shape_links" in source_store
    assert (
        collect_sorted_rows(graph.export_graph(source_store, output_store)) == expected
    )

    published_store = Store(touchy_spark, output_store.root)
    assert set(
        collect_sorted_rows(
            graph.read_graph(published_store, graph.SIMILAR_BUSINESSES), "last_updated"
        )
    ) == {(LOADED_AT,)}
    assert len(published_store.unused_folders()) == len(GRAPH_LAYOUTS) + 1


def test_duplicate_nodes_and_dangling_edges_prevent_publish(spark, dataset, exported):
    invalid_store = dataset.snapshot()
    invalid_store.append("users", invalid_store.read("users").where("user_id = 'u2'"))
    invalid_store.replace(
        "businesses", invalid_store.read("businesses").where("business_id != 'b1'")
    )
    with pytest.raises(
        RefusedInput,
        match="Business 'b1' is listed 0 times, User 'u2' is listed 2 times",
    ):
        graph.export_graph(invalid_store, Store(spark, exported.root))
    assert Store(spark, exported.root).version == exported.version


def test_interrupted_export_preserves_previous_export(
    spark, dataset, exported, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(RelationshipLayout, "write", raise_interrupted)
    with pytest.raises(InterruptedError):
        graph.export_graph(dataset, Store(spark, exported.root))
    reopened_store = Store(spark, exported.root)
    assert [reopened_store.folder(layout.name) for layout in GRAPH_LAYOUTS] == [
        exported.folder(layout.name) for layout in GRAPH_LAYOUTS
    ]


def test_rejects_dataset_without_similarity_tables(spark, tmp_path, capsys):
    assert (
        main(
            [
                "graph",
                "--dataset",
                str(tmp_path / "nothing"),
                "--output",
                str(tmp_path / "graph"),
            ]
        )
        == 1
    )
    assert "build both similarities" in capsys.readouterr().err
