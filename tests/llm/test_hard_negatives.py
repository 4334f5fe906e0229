import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemesh.llm import queries
from tastemesh.llm.hard_negatives import (
    MiningRule,
    to_bit_planes,
    look_up_scores,
    mine_hard_negatives,
    build_subset_sum_tables,
)
from tastemesh.sources.tables import read_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

COLUMNS = "vec_id long, embedding array<double>, label string"


def brute_force(
    rows: list[tuple], rule: MiningRule, anchor_step: int = 5
) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e20 for x in vector
        ):
            row = label, [math.floor(rule.scale * x) for x in vector]
            valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)
    triples = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_step == 0):
        label, anchor_vector = valid_rows[anchor]
        scores = {
            candidate: sum(x * y for x, y in zip(anchor_vector, vector))
            for candidate, (_, vector) in valid_rows.items()
        }
        ranked = sorted(
            valid_rows.keys() - {anchor},
            key=lambda candidate: (-scores[candidate], candidate),
        )
        for positive in [
            candidate for candidate in ranked if valid_rows[candidate][0] == label
        ][: rule.positives]:
            low, high = (
                rule.min_percent * scores[positive],
                rule.max_percent * scores[positive],
            )
            negatives = [
                candidate
                for candidate in ranked
                if valid_rows[candidate][0] != label
                and low <= 100 * scores[candidate] <= high
            ]
            for rank, negative in enumerate(negatives[: rule.negatives], start=1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


@pytest.mark.parametrize(
    "limit, dtype", [(1, np.int32), (200, np.int32), (2**28, np.int64)]
)
def test_lookup_scores_match_inner_products(limit, dtype):
    rng = np.random.default_rng(13)
    anchors, candidates = (
        rng.integers(-limit, limit, (num_rows, 24)) for num_rows in (7, 2500)
    )
    scores = look_up_scores(
        build_subset_sum_tables(anchors.astype(dtype)), to_bit_planes(candidates)
    )
    assert np.array_equal(scores, anchors @ candidates.T)


@pytest.mark.parametrize(
    "rule", [MiningRule(), MiningRule(2, 4, 0, 100, scale=3, block_rows=40)]
)
def test_triples_match_brute_force(spark, rule):
    rng = random.Random(13)
    labels = ["hot"] * 5 + ["a", "b", "c", "d"]
    vectors = [
        [rng.uniform(-1, 1) for _ in range(rng.choice([3, 11, 11]))] for _ in range(420)
    ]
    rows = [
        (n, vector, rng.choice(labels)) for n, vector in enumerate(vectors, start=-20)
    ]
    rows += [(n, rows[0][1], rng.choice(labels)) for n in range(400, 600)]
    edge_case_vectors = [
        None,
        [],
        [0.0],
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [1e30],
        [9e4, -9e4],
        [8e4, 1.0],
    ]
    rows += [(1000 + 5 * n, vector, "a") for n, vector in enumerate(edge_case_vectors)]
    rows += [
        (2000, [1.0], None),
        (2005, [1.0], "alone"),
        (2006, [7e4], "b"),
        (None, [1.0], "a"),
    ]
    rows += [rows[20], (5, [1.0], "a")]

    embeddings = with_conflicting_columns(
        create_df(spark, rows, COLUMNS), "vector", "score", "is_anchor", "bands", "pool"
    )
    expected = brute_force(rows, rule)
    assert len(expected) > 500
    assert (
        collect_sorted_rows(
            mine_hard_negatives(embeddings, F.col("vec_id") % 5 == 0, rule)
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], "a")], [(0, [1.0], "a"), (1, [-1.0], "a"), (2, [-0.7], "b")]],
)
def test_returns_no_rows_without_valid_triples(spark, rows):
    assert (
        collect_sorted_rows(
            mine_hard_negatives(
                create_df(spark, rows, COLUMNS), F.col("vec_id") % 5 == 0
            )
        )
        == []
    )


def test_hard_negative_query_matches_brute_force(spark, data_root):
    embeddings = read_table(spark, str(data_root / "sf0.01"), "embeddings").select(
        "vec_id", "embedding", "label"
    )
    # Split each label into synthetic sublabels so that nearby vectors become negatives.
    embeddings = embeddings.withColumn(
        "label", 3 * F.col("label") + F.col("vec_id") % 3
    )
    expected = brute_force(embeddings.collect(), MiningRule(), anchor_step=50)
    assert len(expected) > 50
    assert collect_sorted_rows(queries.hard_negative_triples(embeddings)) == expected
