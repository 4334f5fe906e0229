import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tastemesh.llm.scoring import score_documents
from tests.llm.corpus import split_lowercase_words, generate_text, create_texts_df
from tests.support import collect_sorted_rows


class ReferenceContextTree:
    """Reference context-tree weighting: score each bit as the ratio of root probabilities with and without it."""

    def __init__(self, texts: list[str | None], depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        self.known = {}
        for text in texts:
            for path, bit in self.decisions(text):
                for node, child in zip(path, [*path[1:], None]):
                    self.counts[node][bit] += 1
                    self.children[node] |= {child} - {None}

    def decisions(self, text: str | None):
        data = (
            b"\n" * self.depth + " ".join(split_lowercase_words(text)).encode() + b"\n"
        )
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index in range(8):
                yield [
                    (bits[:bit_index], data[offset - order : offset])
                    for order in range(self.depth + 1)
                ], int(bits[bit_index])

    def log_weighted(
        self, node: tuple, path: list = (), bit: int | None = None
    ) -> float:
        on_path = node in path
        if not on_path and node in self.known:
            return self.known[node]
        zeros, ones = (
            count + (on_path and bit == value)
            for value, count in enumerate(self.counts[node])
        )
        log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node[1]) < self.depth:
            children = self.children[node] | (
                {path[len(node[1]) + 1]} if on_path else set()
            )
            low, high = sorted(
                (
                    log_prob,
                    sum(self.log_weighted(child, path, bit) for child in children),
                )
            )
            log_prob = high + math.log1p(math.exp(low - high)) - math.log(2)
        if not on_path:
            self.known[node] = log_prob
        return log_prob

    def score(self, text: str | None) -> float:
        decisions = self.decisions(text)
        bit_log_probs = (
            self.log_weighted(path[0], path, bit) - self.log_weighted(path[0])
            for path, bit in decisions
        )
        return sum(bit_log_probs) / math.log(10)


@pytest.mark.parametrize(("depth", "frequent_keys"), [(4, 500_000), (2, 30)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, depth, frequent_keys
):
    rng = random.Random(5)
    rows = [(doc_id, generate_text(rng, 12)) for doc_id in range(12)]
    rows += [
        rows[1],
        (13, None),
        (14, ""),
        (15, "Unseen\t日本  \0"),
        (16, " \n"),
        (None, "ka lo"),
        (17, "x" * 17),
    ]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 5]
    tree = ReferenceContextTree(train_texts, depth)
    train_counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )

    scored = score_documents(
        create_texts_df(spark, rows),
        F.col("doc_id") % 5 == 0,
        depth,
        frequent_keys=frequent_keys,
    )
    actual = scored.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.doc_id]
        token_counts = [
            train_counts[token] for token in [*split_lowercase_words(text), None]
        ]
        base_score = sum(
            math.log10(
                (count + 0.1) / (train_counts.total() + 0.1 * (len(train_counts) + 1))
            )
            for count in token_counts
        )
        assert row.held_out == (row.doc_id is None or row.doc_id % 5 == 0)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            train_counts.total(),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, tree.score(text)), rel=1e-9
        )


def test_held_out_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(6)
    text = generate_text(rng, 300)
    rows = [
        (1, generate_text(rng, 150_000)),
        (2, text),
        (3, "".join(rng.sample(text, len(text)))),
    ]
    train_row, held_out_row, shuffled_row = sorted(
        score_documents(create_texts_df(spark, rows), F.col("doc_id") > 1).collect()
    )
    assert train_row.n_tokens == 150_001
    assert held_out_row.bits_per_byte < 2.5 < 5 < shuffled_row.bits_per_byte


@pytest.mark.parametrize(("rows", "expected"), [([], []), ([(1, "a b")], [(0, 8.0)])])
def test_handles_empty_training_set(spark, rows, expected):
    assert (
        collect_sorted_rows(
            score_documents(create_texts_df(spark, rows), F.lit(True)),
            "train_tokens",
            "bits_per_byte",
        )
        == expected
    )
