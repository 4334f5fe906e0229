import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import corpus_pipeline
from tastemesh.llm import bpe
from tastemesh.llm.frames import stored, temporary_tables
from tastemesh.llm.queries import load_default_vocabulary
from tests.llm.corpus import DOCUMENT_COLUMNS, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def item() -> str:
    return generate_text(random.Random(18), 30)


@pytest.fixture
def empty_corpus(spark, tmp_path, item) -> str:
    create_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    create_df(spark, [], DOCUMENT_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def test_pipeline_chains_stages_and_handles_empty_input(spark, empty_corpus, item):
    rng = random.Random(19)
    texts = {doc_id: generate_text(rng, 120) for doc_id in range(30)}
    # This token is a fake credential.
    texts[3] += ' token = "c41e9b07d3a85f62"'
    texts |= {
        4: generate_text(rng, 50_000),
        5: f"{texts[5]} {item}",
        6: texts[1],
        7: f"{texts[2]} more",
        8: texts[8].upper(),
    }
    rows = [(doc_id, text, "en", "news", len(text)) for doc_id, text in texts.items()]
    rows += [
        rows[0],
        (30, None, None, None, None),
        (31, "", "en", None, 0),
        (None, generate_text(rng, 90), None, None, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_COLUMNS),
        "secrets",
        "leaks",
        "token_ids",
        "n_tokens",
    )
    input_columns = docs.columns
    expected_ids = [row[0] for row in rows]

    with ThreadPoolExecutor(1) as pool:
        empty_run_future = pool.submit(
            corpus_pipeline.run, spark.newSession(), empty_corpus
        )
        dropped_ids_by_stage = {
            "quality": [8, 30, 31],
            "near_duplicates": [0, 6, 7],
            "decontamination": [5],
        }
        for name, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, empty_corpus))
            for doc_id in dropped_ids_by_stage.get(name, []):
                expected_ids.remove(doc_id)
            assert sorted(
                (row.doc_id for row in docs.select("doc_id").collect()), key=str
            ) == sorted(expected_ids, key=str)
            assert name == "tokens" or docs.columns == input_columns
            assert (
                name != "secrets"
                or docs.where("NOT n_chars <=> length(text)").isEmpty()
            )
        assert collect_sorted_rows(empty_run_future.result()) == []

    decoded = dict(
        collect_sorted_rows(
            bpe.decode(docs, load_default_vocabulary()), "doc_id", "text"
        )
    )
    assert (decoded[3], decoded[4]) == (
        texts[3].replace("c41e9b07d3a85f62", "[REDACTED]"),
        texts[4],
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables():
        scoped_files = stored(spark.range(3)).inputFiles()
    unscoped_files = stored(spark.range(3)).inputFiles()
    assert [
        uri
        for uri in scoped_files + unscoped_files
        if Path(uri.removeprefix("file:")).exists()
    ] == unscoped_files
