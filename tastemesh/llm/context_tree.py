"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), with binary decomposition.

Each byte is decomposed into eight binary decisions. Each of the 255 possible bit prefixes has its own context tree,
which branches on the preceding bytes, most recent first. Every node holds a Krichevsky-Trofimov (KT) estimate and
weights it equally against the product of its children, so the prediction for a bit is a mixture over all depths.

An *n-gram* is a byte and the `depth` bytes before it, packed with the oldest byte least significant. A *node* key is
a leading 1, the bit prefix, and then the context in the same order, so shifting right by one byte gives its parent.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.arrays import rebatch_by_group
from tastemesh.llm.frames import colocate_by_key, map_batches, stored

# Work is partitioned by the subtrees at this depth. The nodes above them (at most 255 * 257) are shared by all tasks.
SUBTREE_DEPTH = 2
MAX_DEPTH = 6


class Level(NamedTuple):
    """The sorted nodes at one depth. `own_share` is the posterior weight of a node's KT estimate versus its children."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def gather(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> "Level":
        """Aggregate bit counts and child log probabilities by node. `log_children` is None for leaves."""
        nodes, inverse = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(inverse, zeros)
        ones = np.bincount(inverse, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_sum = np.logaddexp(log_kt, np.bincount(inverse, log_children))
        return cls(nodes, zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum))

    def parents(self) -> "Level":
        return self.gather(self.nodes >> 8, self.zeros, self.ones, self.log_weighted)

    def predict(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each bit at its node, given its probability at the child level."""
        indices = np.searchsorted(self.nodes, nodes)
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        weight = self.own_share[indices]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probs
        )


def compute_code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Map `key, uses, trained` counts of distinct n-grams to `key, uses, bits`, the code length of each last byte.

    However frequent a context is, its subtree has at most 256 ** (depth - 1) n-grams, and far fewer in real text.
    """
    subtree_key = F.shiftright("key", 8 * (depth - SUBTREE_DEPTH)) % 256**SUBTREE_DEPTH
    subtrees_df = colocate_by_key(
        ngram_counts.withColumn("subtree", subtree_key), ["subtree"], "key"
    )
    roots_df = map_batches(
        subtrees_df,
        partial(_compute_subtree_roots, depth=depth),
        "parent long, zeros double, ones double, log double",
    )
    parent_totals = roots_df.groupBy("parent").sum("zeros", "ones", "log").toArrow()
    parent_level = Level.gather(
        *(column.to_numpy() for column in parent_totals.columns)
    )
    compute_lengths = partial(
        _compute_batch_code_lengths,
        depth=depth,
        top=[parent_level, parent_level.parents()],
    )
    return stored(
        map_batches(subtrees_df, compute_lengths, "key long, uses long, bits double")
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse]


def _build_subtrees(
    batch: pa.RecordBatch, depth: int
) -> tuple[np.ndarray, np.ndarray, list[Level]]:
    """Return the leaf and bit for each n-gram's eight decisions, and the levels from the leaves to the subtree roots."""
    keys = batch["key"].to_numpy()
    counts = np.tile(batch["trained"].to_numpy(), 8)
    byte, context = np.divmod(keys, 256**depth)
    prefixes = (byte + 256) >> np.arange(8)[:, None]
    leaves = ((prefixes >> 1) * 256**depth + context).ravel()
    bits = (prefixes & 1).ravel()
    levels = [Level.gather(leaves, counts * (1 - bits), counts * bits, None)]
    for _ in range(depth - SUBTREE_DEPTH):
        levels.append(levels[-1].parents())
    return leaves, bits, levels


def _compute_subtree_roots(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["subtree"]):
        _, _, (*_, roots) = _build_subtrees(batch, depth)
        yield pa.record_batch(
            {
                "parent": roots.nodes >> 8,
                "zeros": roots.zeros,
                "ones": roots.ones,
                "log": roots.log_weighted,
            }
        )


def _compute_batch_code_lengths(
    batches: Iterator[pa.RecordBatch], depth: int, top: list[Level]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["subtree"]):
        leaves, bits, levels = _build_subtrees(batch, depth)
        probabilities = 0.5
        for height, level in enumerate(levels + top):
            probabilities = level.predict(leaves >> 8 * height, bits, probabilities)
        code_lengths = -np.log2(probabilities).reshape(8, -1).sum(axis=0)
        yield pa.record_batch(
            {"key": batch["key"], "uses": batch["uses"], "bits": code_lengths}
        )
