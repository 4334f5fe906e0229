import random
from collections import Counter

import numpy as np
import pytest

from tastemesh.llm import near_duplicates
from tastemesh.llm.arrays import mix64
from tastemesh.llm.linking import link_within_groups, resolve_component_roots
from tastemesh.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_odd_sketches,
)
from tastemesh.llm.words import minhash, to_minhash_keys
from tests.llm import brute_force
from tests.llm.corpus import generate_text, create_texts_df
from tests.support import create_df, collect_sorted_rows


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    base_text = generate_text(rng, 90)
    long_text = generate_text(rng, 120_000)
    texts = [
        f"{base_text} {generate_text(rng, rng.randint(0, 45))}" for _ in range(70)
    ] + [base_text.upper()] * 30
    texts += [make_numbered_words(start, start + 60) for start in range(0, 240, 6)]
    texts += [
        make_numbered_words(1000, 1104),
        make_numbered_words(1000, 1079),
        make_numbered_words(2000, 2104),
        make_numbered_words(2000, 2078),
    ]
    texts += [generate_text(rng, 50) for _ in range(20)] + [
        long_text,
        long_text + " tail",
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\x0b",
        "É",
        "é",
        "a b",
        "a\xa0b",
        "a b c d e",
        "a a a a a a a",
        "a\0",
    ]
    rng.shuffle(texts)
    text_rows = list(enumerate(texts, start=-3))
    rows_linked_by_id = [(900, "x y"), (901, "x y"), (901, "z"), (902, "z")]
    return [
        *text_rows,
        text_rows[5],
        text_rows[5],
        (None, base_text),
        (None, None),
        *rows_linked_by_id,
    ]


@pytest.mark.parametrize(("block_size", "chain_length"), [(2048, 0), (7, 500)])
def test_groups_match_brute_force_with_and_without_split_buckets_and_chains(
    spark, rows, block_size, chain_length
):
    rows = rows + [
        (1000 + n, make_numbered_words(10_000 + 6 * n, 10_060 + 6 * n))
        for n in range(chain_length)
    ]
    groups_df = find_near_duplicate_groups(
        create_texts_df(spark, rows), NearDuplicateRule(block_size=block_size)
    )
    assert Counter(collect_sorted_rows(groups_df)) == brute_force.near_duplicate_groups(
        rows
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (3, "c"),
        (4, ""),
        (None, "a b"),
    ]
    documents = create_texts_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "row") == [
        (*row, "my row") for row in (rows[6], rows[0], rows[4], rows[5])
    ]


def test_comparison_count_is_linear_when_all_members_are_similar(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_match_all_comparator(payloads):
        def is_similar(row, candidates):
            comparison_count.add(len(candidates))
            return np.ones(len(candidates), bool)

        return is_similar

    members = create_df(
        spark,
        [(7, n, 1, "x") for n in range(5000)],
        "group long, doc_id long, weight int, payload string",
    )
    links = link_within_groups(
        members.drop("payload"),
        members.select("doc_id", "payload"),
        make_match_all_comparator,
        100,
    )
    assert collect_sorted_rows(links) == [(7, doc_id, 0) for doc_id in range(1, 5000)]
    assert comparison_count.value == 4999


@pytest.mark.parametrize("block_size", [2048, 10_000])
def test_full_comparison_count_is_linear_for_pages_sharing_a_template(
    spark, monkeypatch, block_size
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_in_full = near_duplicates._SetComparison.in_full

    def count_comparisons(self, row, candidates):
        comparison_count.add(len(candidates))
        return original_in_full(self, row, candidates)

    monkeypatch.setattr(near_duplicates._SetComparison, "in_full", count_comparisons)
    # Every tenth page duplicates the previous page with one extra word.
    original_ids = {doc_id: doc_id - (doc_id % 10 == 1) for doc_id in range(4000)}
    pages = {
        n: f"{make_numbered_words(0, 164)} {make_numbered_words(1000 + 50 * original_id, 1040 + 49 * original_id + n)}"
        for n, original_id in original_ids.items()
    }
    groups_df = find_near_duplicate_groups(
        create_texts_df(spark, list(pages.items())),
        NearDuplicateRule(block_size=block_size),
    )
    assert (
        dict(collect_sorted_rows(groups_df, "doc_id", "component_id")) == original_ids
    )
    assert 400 <= comparison_count.value < len(pages) / 4


def test_long_chain_of_shuffled_ids_resolves_to_one_component(spark):
    ids = random.Random(2).sample(range(40), 40)
    links = create_df(
        spark,
        [(max(pair), min(pair)) for pair in zip(ids, ids[1:])],
        "doc_id long, root long",
    )
    assert collect_sorted_rows(resolve_component_roots(links)) == [
        (doc_id, 0) for doc_id in range(1, 40)
    ]


@pytest.mark.parametrize(
    ("shared", "own", "passing"), [(150, 25, 1.0), (6, 1, 1.0), (80, 60, 0.0)]
)
def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(
    shared, own, passing
):
    rule, num_pairs = NearDuplicateRule(), 2000
    shingle_hashes = np.random.default_rng(3).integers(
        0, 2**64, (num_pairs, shared + 2 * own), np.uint64
    )

    def build_sketches(sets: np.ndarray) -> np.ndarray:
        signatures = minhash(
            sets.ravel(), np.arange(num_pairs) * (shared + own), rule.samples
        ).T
        return build_odd_sketches(
            mix64(to_minhash_keys(np.arange(rule.samples), signatures)),
            rule.sketch_bits,
        )

    odd_bits = np.bitwise_count(
        build_sketches(shingle_hashes[:, own:])
        ^ build_sketches(shingle_hashes[:, :-own])
    ).sum(axis=1)
    assert (odd_bits <= rule.max_odd_bits).mean() == passing
    if passing:
        assert (rule.max_odd_bits - odd_bits.mean()) / odd_bits.std() == pytest.approx(
            rule.margin, abs=0.4
        )
