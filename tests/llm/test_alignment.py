import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemesh.llm import alignment, queries
from tests.llm import brute_force
from tests.llm.corpus import generate_text, create_texts_df, with_conflicting_columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def sides() -> tuple[alignment.Side, alignment.Side]:
    return alignment.Side.byte_level(
        queries.load_default_vocabulary()
    ), alignment.Side.pieces(queries.load_default_piece_model())


@given(st.sets(st.integers(1, 99)), st.sets(st.integers(1, 99)))
def test_finds_all_shared_boundaries(a_offsets, b_offsets):
    a_ends, b_ends = (
        np.array(sorted({0, 100, *offsets})) for offsets in (a_offsets, b_offsets)
    )
    a_indices, b_indices = alignment.find_shared_boundaries(
        a_ends, b_ends, np.array([0, len(a_ends) - 1])
    )
    assert (
        list(a_ends[a_indices])
        == list(b_ends[b_indices])
        == sorted({0, 100} | a_offsets & b_offsets)
    )


def test_long_span_without_shared_boundary_forms_one_group():
    a_ends = np.arange(0, 400_001, 2)
    b_ends = np.array([0, 2, *range(3, 400_000, 2), 400_000])
    a_indices, _ = alignment.find_shared_boundaries(
        a_ends, b_ends, np.array([0, len(a_ends) - 1])
    )
    assert list(a_ends[a_indices]) == [0, 2, 400_000]


@pytest.mark.parametrize("head_rows", [0, 50, 1_000_000])
def test_groups_and_link_statistics_match_brute_force(spark, sides, head_rows):
    rng = random.Random(12)
    fragments = [
        *" \n\t\0aaeth.,=12é日😀�",
        "  ",
        " the",
        "ing",
        "'ll",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a▁marker",
        " ",
        "=" * 3001,
        generate_text(rng, 60_000),
        *(generate_text(rng, 30) for _ in range(100)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "twice over"), (0, "twice over")]

    aligned_df = with_conflicting_columns(
        alignment.align(create_texts_df(spark, rows), *sides, spelled=True),
        "rare",
        "n_best",
    )
    scored_df = alignment.score_links(aligned_df, head_rows)
    expected = brute_force.compute_alignments([text for _, text in rows])
    actual = collect_sorted_rows(
        scored_df, "doc_id", "n_links", "n_best", "count_sum", "groups", "rare", "row"
    )
    assert Counter(actual) == Counter(
        (row[0], *stats[3:], "my rare", "my row") for row, stats in zip(rows, expected)
    )


def test_tied_links_are_all_marked_best(spark, sides):
    # Byte-level BPE has one token for " 12"; SentencePiece splits it into the whitespace marker and two digits.
    counts_df = alignment.count_links(
        alignment.align(create_texts_df(spark, [(1, "12 12"), (2, "12")]), *sides)
    )
    assert collect_sorted_rows(counts_df, "documents", "best") == [(2, True)] * 3


def test_handles_untokenizable_text_and_empty_input(spark, sides):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert collect_sorted_rows(alignment.align(invalid_df, *sides)) == [
        (0, [], [], [], [], b"")
    ]
    for documents_df, expected in (
        (invalid_df, [(0, "", 0, 0, 0)]),
        (create_texts_df(spark, []), []),
    ):
        aligned_df = alignment.align(documents_df, *sides, spelled=True)
        assert collect_sorted_rows(alignment.score_links(aligned_df)) == expected
