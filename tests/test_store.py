import random
from pathlib import Path

import pytest

from tastemesh import Store
from tests.support import create_df, collect_sorted_rows

COLUMNS = "key int, value string"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path))
    store.replace("t", create_df(spark, [(1, "a"), (2, "b"), (2, "c")], COLUMNS))
    store.publish()
    return store


def test_changes_are_invisible_until_published(spark, store):
    store.upsert("t", ["key"], create_df(spark, [(2, "new")], COLUMNS))
    store.create_empty("other", COLUMNS)
    store.notes["note"] = 1
    reader = Store(spark, store.root)
    assert (reader.read("t").count(), "other" in reader, reader.notes) == (3, False, {})

    store.publish()
    latest_reader = Store(spark, store.root)
    assert collect_sorted_rows(latest_reader.read("t")) == [(1, "a"), (2, "new")]
    assert (collect_sorted_rows(latest_reader.read("other")), latest_reader.notes) == (
        [],
        {"note": 1},
    )
    assert reader.read("t").count() == 3


def test_concurrent_writer_fails_to_publish(spark, store):
    concurrent_writer = Store(spark, store.root)
    store.publish()
    with pytest.raises(FileExistsError):
        concurrent_writer.publish()


@pytest.mark.parametrize(("base_rows", "rewritten"), [(3, True), (50_000, False)])
def test_repeated_writes_match_dict_model_without_rewriting_large_table(
    spark, store, base_rows, rewritten
):
    store.replace(
        "t", spark.range(base_rows).selectExpr("int(id) AS key", "string(id) AS value")
    )
    base_dir = store.folder("t")
    rng, expected = random.Random(1), {
        key: [str(key)] for key in range(min(base_rows, 8))
    }
    for step in range(7):
        updates = {
            key: [f"{step}-{n}" for n in range(rng.randint(1, 2))]
            for key in rng.sample(range(8), 2)
        }
        deleted_keys = rng.sample(range(8), 2)
        updates_df = create_df(
            spark,
            [(key, value) for key, values in updates.items() for value in values],
            COLUMNS,
        )
        store.upsert(
            "t",
            ["key"],
            updates_df,
            create_df(spark, [(key,) for key in deleted_keys], "key int"),
        )
        store.append("t", create_df(spark, [(-1 - step, "appended")], COLUMNS))
        expected = (
            {key: expected[key] for key in expected.keys() - deleted_keys}
            | updates
            | {-1 - step: ["appended"]}
        )
        actual = collect_sorted_rows(store.read("t").where("key < 8"))
        assert actual == sorted(
            (key, value) for key, values in expected.items() for value in values
        )
    assert (store.folder("t") != base_dir) == rewritten
    assert len(store.unused_folders()) > 8


def test_replaced_folders_are_reported_as_unused_but_not_deleted(spark, store):
    original_dir = store.folder("t")
    store.replace("t", create_df(spark, [(3, "d")], COLUMNS))
    store.append("t", create_df(spark, [(4, "e")], COLUMNS))
    store.publish()
    assert collect_sorted_rows(store.read("t")) == [(3, "d"), (4, "e")]
    assert store.unused_folders() == [f"file:{original_dir}"]
    assert Path(original_dir).exists()


def test_clustered_read_prunes_by_lookup_keys(spark, store):
    store.replace_clustered(
        "t", spark.range(1600).selectExpr("int(id) AS key", "'old' AS value"), "key", 16
    )
    store.upsert("t", ["key"], create_df(spark, [(7, "new")], COLUMNS))
    store.append("t", create_df(spark, [(-1, "added")], COLUMNS))
    keys_df = create_df(spark, [(7,), (8,), (-1,)], "key int")
    for _ in range(2):
        pruned_df = store.read("t", near=keys_df)
        assert collect_sorted_rows(pruned_df.join(keys_df, "key")) == [
            (-1, "added"),
            (7, "new"),
            (8, "old"),
        ]
        assert pruned_df.count() < 400 < 1601 == store.read("t").count()
        store.compact("t")


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table 'nothing'"):
        store.read("nothing")
