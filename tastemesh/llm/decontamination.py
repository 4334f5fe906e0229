"""Find benchmark items inside documents with a size-partitioned MinHash index (after Zhu et al., VLDB 2016).

An item leaks into a document that contains a given fraction of its word shingles. Plain MinHash cannot detect this,
since a short item has a tiny Jaccard similarity with a long document. Items are therefore partitioned by shingle
count, and for each partition a document is scanned in windows as large as the partition's largest items.

A shingle shared by an item of size q and a window of size w has the minimum hash in both with probability at least
1 / (q + w - 1), regardless of its position in the document. Each partition uses this bound to choose how many MinHash
samples it needs to detect a leak, independent of document length.

Documents are scanned in a single pass regardless of benchmark size. A bounded-size Bloom filter prefilters their
samples, those that pass are joined to the items' samples, and every candidate is verified on the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.arrays import Ragged, mix64, concat_ranges, split_batches
from tastemesh.llm.frames import (
    map_batches,
    row_key,
    stored,
    join_row_annotations,
    drop_rejected_rows,
)
from tastemesh.llm.words import (
    WORD_PATTERN,
    minhash,
    shingle_sets,
    shingles,
    to_minhash_keys,
)
from tastemesh.operators.joins import lookup_table

_MIN_WINDOW = 16
_BLOOM_BITS_PER_KEY = 5
_HIT_SCHEMA = (
    "row_key struct<doc_id: long, content: long>, keys array<long>, found array<long>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """An item leaks into a document that contains at least `min_percent` of its distinct shingles.

    `miss_chance` bounds the false negative probability at that threshold. `screen_words` is the Bloom filter size in
    64-bit words; with fewer than about twenty per item, more samples are shuffled but the result is the same.
    """

    min_percent: int = 50
    shingle_words: int = 5
    miss_chance: float = 1e-6
    screen_words: int = 1 << 22

    def __post_init__(self) -> None:
        if not (
            0 < self.min_percent <= 100
            and 0 < self.miss_chance < 1
            and self.screen_words.bit_count() == 1
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, miss_chance below 1, and screen_words a power of two"
            )


class _SizePartition(NamedTuple):
    """The items whose shingles have `width` words and whose sizes round up to the same `window` size."""

    width: int
    window: int
    samples: int

    def keys(self, sample_indices: np.ndarray, min_hashes: np.ndarray) -> np.ndarray:
        """Return join keys that match for the same MinHash value and permutation, within this partition only."""
        return mix64(
            mix64(to_minhash_keys(sample_indices, min_hashes))
            + np.uint64(self.window << 16 | self.width)
        ).view(np.int64)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add `leaks`, a sorted array of `item_id, containment` for the benchmark items found in each document.

    `benchmark` has `item_id, text` rows. All document rows and columns are preserved, except an existing `leaks`
    column. Each row is evaluated on its own text, so ids may be null or duplicated. Items without words never match,
    duplicate items count once, and an item shorter than a shingle matches wherever all its words appear consecutively.
    """
    leaks = F.sort_array(F.collect_set(F.struct("item_id", "containment"))).alias(
        "leaks"
    )
    flagged_df = join_row_annotations(
        documents, _find_leaks(documents, benchmark, rule).groupBy("row_key").agg(leaks)
    )
    return flagged_df.withColumn("leaks", F.coalesce("leaks", F.array()))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows in which `flag_contaminated` finds a leak, leaving the rest unchanged."""
    return drop_rejected_rows(documents, _find_leaks(documents, benchmark, rule))


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items_df = _prepare_benchmark_items(benchmark, rule)
    partitions = _build_size_partitions(items_df, rule)
    sample_fn = partial(_sample_items, partitions=partitions, rule=rule)
    samples_df = stored(
        map_batches(items_df, sample_fn, "item long, key long, word long, bits long")
    )
    bloom_filter = (
        samples_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    texts_df = documents.select(row_key(documents).alias("row_key"), "text")
    hits_df = map_batches(
        texts_df,
        partial(
            _find_candidate_hits, partitions=partitions, screen=bloom_filter, rule=rule
        ),
        _HIT_SCHEMA,
    )
    hits_df = stored(hits_df.withColumn("hit", F.monotonically_increasing_id()))
    bloom_filter.destroy()

    matched_df = hits_df.select("hit", F.explode("keys").alias("key")).join(
        lookup_table(samples_df[["key", "item"]]), "key"
    )
    candidates_df = (
        matched_df.select("hit", "item")
        .distinct()
        .join(lookup_table(items_df), "item")
        .join(hits_df, "hit")
    )
    overlap = F.size(F.array_intersect("found", "shingles")).cast("long")
    item_size = F.size("shingles")
    verified_df = candidates_df.where(
        100 * overlap >= rule.min_percent * item_size.cast("long")
    )
    return verified_df.select(
        "row_key", "item_id", (overlap / item_size).alias("containment")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return `item, item_id, width, window, shingles`. Items shorter than a full shingle get a window size of 1."""
    width = F.least(
        F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(rule.shingle_words)
    ).alias("width")
    texts_df = benchmark.where(F.col("text").rlike(WORD_PATTERN)).select(
        F.col("item_id").cast("long"), width, "text"
    )
    items_df = map_batches(
        texts_df.distinct(),
        _shingle_items,
        "item_id long, width int, shingles array<long>",
    )
    window = F.greatest(
        F.pow(2, F.ceil(F.log2(F.size("shingles")))).cast("long"), F.lit(_MIN_WINDOW)
    )
    window = F.when(F.col("width") < rule.shingle_words, 1).otherwise(window)
    return stored(
        items_df.withColumns(
            {"window": window, "item": F.monotonically_increasing_id()}
        )
    )


def _build_size_partitions(
    items_df: DataFrame, rule: ContaminationRule
) -> list[_SizePartition]:
    """Build the size partitions: at most one per power of two, and one per width below the full shingle width."""
    item_size = F.size("shingles").cast("long")
    min_hit_prob = F.min(
        F.ceil(rule.min_percent * item_size / 100) / (item_size + F.col("window") - 1)
    )
    return [
        _SizePartition(
            width,
            window,
            (
                1
                if hit_prob == 1
                else math.ceil(math.log(rule.miss_chance) / math.log1p(-hit_prob))
            ),
        )
        for width, window, hit_prob in items_df.groupBy("width", "window")
        .agg(min_hit_prob)
        .collect()
    ]


def _shingle_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        widths = batch["width"].to_numpy()
        for width in np.unique(widths).tolist():
            width_batch = batch.filter(widths == width)
            hashes, offsets = shingle_sets(width_batch["text"], width)
            item_shingles = Ragged(hashes.view(np.int64), offsets)
            yield width_batch.drop_columns("text").append_column(
                "shingles", item_shingles.to_lists()
            )


def _sample_items(
    batches: Iterator[pa.RecordBatch],
    partitions: list[_SizePartition],
    rule: ContaminationRule,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "shingles"):
        widths, windows = (batch[name].to_numpy() for name in ("width", "window"))
        for partition in partitions:
            partition_batch = batch.filter(
                (widths == partition.width) & (windows == partition.window)
            )
            hashes, offsets = Ragged.of_lists(partition_batch["shingles"])
            min_hashes = minhash(hashes, offsets[:-1], partition.samples)
            keys = partition.keys(
                np.arange(partition.samples)[:, None], min_hashes
            ).ravel()
            items = np.tile(partition_batch["item"].to_numpy(), partition.samples)
            word_indices = min_hashes.ravel() % np.int64(rule.screen_words)
            yield pa.record_batch(
                {
                    "item": items,
                    "key": keys,
                    "word": word_indices,
                    "bits": _bloom_filter_bits(keys),
                }
            )


def _bloom_filter_bits(keys: np.ndarray) -> np.ndarray:
    """Return the bitmask that each key sets in the Bloom filter word selected by its MinHash value."""
    return np.bitwise_or.reduce(
        [1 << (keys >> 6 * i & 63) for i in range(_BLOOM_BITS_PER_KEY)]
    )


def _find_candidate_hits(
    batches: Iterator[pa.RecordBatch],
    partitions: list[_SizePartition],
    screen: Broadcast,
    rule: ContaminationRule,
) -> Iterator[pa.RecordBatch]:
    """For each text and width with Bloom filter hits, yield the matching `keys` and all shingles `found` in the text."""
    bloom_words = np.zeros(rule.screen_words, np.int64)
    index_mask = np.uint32(rule.screen_words - 1)
    bloom_words[screen.value["word"].to_numpy()] = screen.value["bits"].to_numpy()
    is_occupied = bloom_words != 0

    def probe_bloom_filter(
        doc_shingles: Ragged, partition: _SizePartition
    ) -> np.ndarray:
        window_counts = -(-doc_shingles.lengths // partition.window)
        row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        min_hashes = minhash(
            doc_shingles.values,
            doc_shingles.offsets[row_indices]
            + partition.window * concat_ranges(0, window_counts),
            partition.samples,
        )
        sample_indices, window_indices = np.divmod(
            np.flatnonzero(is_occupied.take(min_hashes & index_mask)),
            max(len(row_indices), 1),
        )
        min_hashes = min_hashes[sample_indices, window_indices]
        keys = partition.keys(sample_indices, min_hashes)
        return np.column_stack([row_indices[window_indices], keys])[
            _bloom_filter_bits(keys) & ~bloom_words[min_hashes & index_mask] == 0
        ]

    for batch in split_batches(batches, "text"):
        for width in {partition.width for partition in partitions}:
            doc_shingles = shingles(batch["text"], width)
            hits = np.concatenate(
                [
                    probe_bloom_filter(doc_shingles, partition)
                    for partition in partitions
                    if partition.width == width
                ]
            )
            row_indices, keys = np.unique(hits, axis=0).T
            hit_rows, key_counts = np.unique(row_indices, return_counts=True)
            list_columns = Ragged.of_lengths(keys, key_counts), Ragged(
                doc_shingles.values.view(np.int64), doc_shingles.offsets
            ).take(hit_rows)
            columns = [
                batch["row_key"].take(hit_rows),
                *(column.to_lists() for column in list_columns),
            ]
            yield pa.record_batch(columns, ["row_key", "keys", "found"])
