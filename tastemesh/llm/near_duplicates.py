"""Near-duplicate detection with banded MinHash LSH and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

1. Documents with identical shingle sets are deduplicated, with the lowest id as their representative.
2. Representatives that match on any band of MinHash samples become candidate pairs.
3. Each sample also flips one bit of a document's odd sketch. Shared samples cancel in the XOR of two sketches, so its
   popcount estimates their similarity. Candidates that pass this check are merged into clusters.
4. Only clustered texts are shuffled, and they are linked if their full shingle sets meet the similarity threshold.
   Pages that only share a template are separated first, since similar sets must share one of their rarest shingles
   (prefix filtering; Xiao, Wang, Lin and Yu, WWW 2008).

There are no false positives. With the default settings, the false negative rate is about one in a million for a pair
exactly at the threshold, and far lower for more similar pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.llm.arrays import (
    Ragged,
    mix64,
    concat_ranges,
    run_start_mask,
    split_batches,
)
from tastemesh.llm.frames import id_column, map_batches, stored
from tastemesh.llm.linking import (
    Comparison,
    link_within_groups,
    resolve_component_roots,
)
from tastemesh.llm.words import minhash, shingle_sets, to_minhash_keys
from tastemesh.operators.joins import lookup_table, lookup_table_or_none
from tastemesh.operators.ranking import top_k

_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, set_digest binary, bands array<long>, sketch binary"
)

# Fixed overhead added to each document's shingle count, so that blocks are limited in both rows and bytes.
_DOCUMENT_WEIGHT = 500
_LARGE_CLUSTER_BLOCKS = 8
# Up to this many candidates are compared directly, without the prefix index.
_SMALL_GROUP_TEXTS = 8


@dataclass(frozen=True)
class NearDuplicateRule:
    """Documents are linked if the Jaccard similarity of their word shingle sets is at least `min_percent` / 100.

    A candidate pair passes the sketch check if its Hamming distance is at most `margin` standard deviations above the
    expected distance at the threshold. `block_size` limits how many documents a task compares at once and does not
    affect the result.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 72
    samples_per_band: int = 6
    sketch_bits: int = 1024
    margin: float = 5.0
    block_size: int = 2048

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.sketch_bits % 64:
            raise ValueError(
                "min_percent must be from 1 to 100, and sketch_bits a multiple of 64"
            )

    @property
    def samples(self) -> int:
        return self.bands * self.samples_per_band

    @property
    def max_odd_bits(self) -> float:
        """The maximum Hamming distance between two sketches at which a candidate pair passes."""
        bits = self.sketch_bits
        similarity = self.min_percent / 100

        def parity_bias(subset_size: int) -> float:
            # A sample on which two documents differ flips two random bits.
            return (
                similarity + (1 - similarity) * (1 - 2 * subset_size / bits) ** 2
            ) ** self.samples

        variance = (
            bits + bits * (bits - 1) * parity_bias(2) - (bits * parity_bias(1)) ** 2
        ) / 4
        return bits * (1 - parity_bias(1)) / 2 + self.margin * math.sqrt(variance)


def find_near_duplicate_groups(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for each input row.

    `component_id` is the lowest id in the row's connected component, and `kept` is true for the document with that id.

    Null texts and texts without words have no shingles and are never linked. Rows with the same id are treated as one
    document, which can be linked through any of its texts. Rows with a null id are never compared: they are kept, with
    a null `component_id`.
    """
    texts = documents.select(id_column(), "text")
    signatures = stored(
        map_batches(texts, partial(_sign, rule=rule), _SIGNATURE_SCHEMA)
    )
    valid_df = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")

    digest_groups = valid_df.groupBy("set_digest").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("copies")
    )
    valid_df = valid_df.join(
        lookup_table(digest_groups.where("copies > 1").drop("copies")),
        "set_digest",
        "left",
    )
    exact_links = valid_df.where("doc_id != root").select("doc_id", "root")
    representatives = valid_df.where("root IS NULL").unionByName(
        valid_df.where("doc_id = root").distinct()
    )

    verified_links = _verify_candidate_links(
        _cluster_by_sketch(representatives, rule), signatures, texts, rule
    )
    components = lookup_table(
        resolve_component_roots(verified_links.drop("group").unionByName(exact_links))
    )
    return signatures.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group and all rows with a null id, preserving all columns.

    If several rows share a kept id, only the one whose text sorts last is kept.
    """
    id_counts = (
        find_near_duplicate_groups(documents, rule)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected = stored(id_counts.where(~F.col("kept") | (F.col("count") > 1)))
    affected_ids = lookup_table(affected.select("doc_id"))
    unaffected = documents.join(
        affected_ids, documents["doc_id"] == affected_ids["doc_id"], "left_anti"
    )
    duplicate_ids = lookup_table_or_none(affected.where("kept").select("doc_id"))
    if duplicate_ids is None:
        return unaffected
    duplicates = documents.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    return unaffected.union(
        top_k(duplicates, ["doc_id"], [F.desc("row.text"), F.to_json("row")], 1).select(
            "row.*"
        )
    )


def build_odd_sketches(samples: np.ndarray, num_bits: int) -> np.ndarray:
    """Encode each row of hashed MinHash samples as a parity bitmap of `num_bits` / 8 bytes."""
    positions = (samples % np.uint64(num_bits)).astype(np.int64) + num_bits * np.arange(
        len(samples)
    )[:, None]
    flip_counts = np.zeros(len(samples) * num_bits, np.uint8)
    np.add.at(flip_counts, positions.ravel(), np.uint8(1))
    return np.packbits(flip_counts & 1).reshape(len(samples), num_bits // 8)


def _cluster_by_sketch(
    representatives: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return `group, doc_id` rows such that every candidate pair that passes the sketch check shares a group."""
    buckets = representatives.select(
        F.explode("bands").alias("group"), "doc_id", F.lit(1).alias("weight")
    )
    sketches = representatives.select("doc_id", F.col("sketch").alias("payload"))
    links = link_within_groups(
        buckets, sketches, partial(_build_sketch_comparison, rule=rule), rule.block_size
    )
    components = resolve_component_roots(links.drop("group"))
    clusters = components.select(
        F.col("root").alias("group"), _explode_link_endpoints()
    ).distinct()
    sizes = components.groupBy(F.col("root").alias("group")).count()
    large_clusters = lookup_table_or_none(
        sizes.where(F.col("count") > _LARGE_CLUSTER_BLOCKS * rule.block_size)
    )
    return (
        clusters
        if large_clusters is None
        else _split_chained_clusters(stored(clusters), large_clusters, links, rule)
    )


def _split_chained_clusters(
    clusters: DataFrame,
    large_clusters: DataFrame,
    links: DataFrame,
    rule: NearDuplicateRule,
) -> DataFrame:
    """Split large clusters into one subgroup per LSH bucket when that requires fewer pairwise comparisons.

    This applies to chains of gradually changing texts, whose distant members then do not need to be compared.
    """
    bucket_members = links.select(
        F.col("group").alias("bucket"), _explode_link_endpoints()
    )
    subgroups = bucket_members.join(
        clusters.join(large_clusters, "group"), "doc_id"
    ).distinct()
    subgroups = stored(subgroups.withColumn("part", F.xxhash64("group", "bucket")))
    size = F.count("*").cast("double")
    # Shuffling a text costs about as much as comparing it with a whole block.
    pair_cost = (size * F.greatest(size, F.lit(rule.block_size))).alias("pairs")
    subgroup_costs = subgroups.groupBy("group", "count", "part").agg(pair_cost)
    split_costs = subgroup_costs.groupBy("group", "count").agg(
        F.sum("pairs").alias("pairs")
    )
    chains = lookup_table(
        split_costs.where(F.col("pairs") < F.pow("count", 2)).select("group")
    )
    return clusters.join(chains, "group", "left_anti").union(
        subgroups.join(chains, "group").select("part", "doc_id")
    )


def _explode_link_endpoints() -> Column:
    return F.explode(F.array("doc_id", "root")).alias("doc_id")


def _verify_candidate_links(
    clusters: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    rule: NearDuplicateRule,
) -> DataFrame:
    def get_texts(members: DataFrame) -> DataFrame:
        return texts.join(
            lookup_table(members.select("doc_id")), "doc_id", "left_semi"
        ).distinct()

    weight = (F.max("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    block_weight = rule.block_size * _DOCUMENT_WEIGHT
    members = stored(
        signatures.join(clusters, "doc_id").groupBy("group", "doc_id").agg(weight)
    )
    group_weights = members.groupBy("group").agg(F.sum("weight").alias("total"))
    large_groups = lookup_table_or_none(
        group_weights.where(F.col("total") > block_weight).select("group")
    )
    if large_groups is not None:
        to_split = members.join(large_groups, "group")
        members = stored(
            members.join(large_groups, "group", "left_anti").union(
                _split_by_rare_shingles(to_split, get_texts(to_split), rule)
            )
        )
    payloads = get_texts(members).withColumnRenamed("text", "payload")
    return link_within_groups(
        members, payloads, partial(_build_set_comparison, rule=rule), block_weight
    )


def _split_by_rare_shingles(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Split groups into components connected by their members' rarest shingles. Similar pairs are never separated."""
    sets = map_batches(
        texts, partial(_shingle_batches, rule=rule), "doc_id long, shingles array<long>"
    )
    sets = stored(
        sets.join(members, "doc_id").withColumn(
            "text_number", F.monotonically_increasing_id()
        )
    )
    size = F.size("shingles").cast("long").alias("size")
    join_key = ["group", "shingle"]
    postings = sets.select(
        "group", "doc_id", "text_number", size, F.explode("shingles").alias("shingle")
    )
    shared_postings = postings.join(
        lookup_table(postings.groupBy(join_key).count().where("count > 1")), join_key
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("text_number").orderBy(F.desc("count"), "shingle")
    )
    with_bounds = shared_postings.withColumn(
        "reach", _scaled_size_bound(max_overlap.cast("long"), F.col("size"), rule)
    )
    prefixes = stored(
        with_bounds.where(100 * F.col("reach") >= rule.min_percent**2 * F.col("size"))
    )

    limits = prefixes.groupBy(join_key).agg(
        F.max("reach").alias("furthest"), F.min("size").alias("smallest")
    )
    size_filter = f"{rule.min_percent} * size <= furthest AND {rule.min_percent} * smallest <= reach"
    candidates = stored(
        prefixes.join(lookup_table(limits), join_key)
        .where(size_filter)
        .select(*join_key, "doc_id")
    )
    min_ids = lookup_table(
        candidates.groupBy(join_key).agg(F.min("doc_id").alias("root"))
    )
    roots = resolve_component_roots(
        stored(
            candidates.join(min_ids, join_key)
            .where("doc_id != root")[["doc_id", "root"]]
            .distinct()
        )
    )
    subgroup_id = F.xxhash64("group", F.coalesce("root", "doc_id")).alias("group")
    return members.join(roots, "doc_id", "left").select(subgroup_id, "doc_id", "weight")


def _scaled_size_bound(
    max_overlap: Column | np.ndarray, size: Column | np.ndarray, rule: NearDuplicateRule
) -> Column | np.ndarray:
    """Return `min_percent` times the maximum size of a set similar to one of `size`, given `max_overlap` shingles."""
    return (100 + rule.min_percent) * max_overlap - rule.min_percent * size


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], rule: NearDuplicateRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        hashes, offsets = shingle_sets(batch["text"], rule.shingle_words)
        yield batch.select(["doc_id"]).append_column(
            "shingles", Ragged(hashes.view(np.int64), offsets).to_lists()
        )


def _sign(
    batches: Iterator[pa.RecordBatch], rule: NearDuplicateRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        row_offsets = np.arange(len(batch) + 1)
        sets = shingle_sets(batch["text"], rule.shingle_words)
        has_shingles = sets.lengths > 0
        min_hashes = np.zeros((len(batch), rule.samples), np.uint32)
        min_hashes[has_shingles] = minhash(
            sets.values, sets.offsets[:-1][has_shingles], rule.samples
        ).T
        samples = mix64(to_minhash_keys(np.arange(rule.samples), min_hashes))
        bands = samples.reshape(-1, rule.samples_per_band).sum(axis=1).view(np.int64)
        sketches = build_odd_sketches(samples, rule.sketch_bits)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "set_digest": [
                    blake2b(sets.row(i), digest_size=16).digest()
                    for i in row_offsets[:-1]
                ],
                "bands": Ragged(bands, row_offsets * rule.bands).to_lists(),
                "sketch": Ragged(
                    sketches.ravel(), row_offsets * sketches.shape[1]
                ).to_binary(),
            }
        )


def _build_sketch_comparison(column: pa.Array, rule: NearDuplicateRule) -> Comparison:
    sketches = Ragged.of_bytes(column).values.view(np.uint64).reshape(len(column), -1)
    max_distance = rule.max_odd_bits
    return (
        lambda row, others: np.bitwise_count(sketches[others] ^ sketches[row]).sum(
            axis=1
        )
        <= max_distance
    )


def _build_set_comparison(column: pa.Array, rule: NearDuplicateRule) -> Comparison:
    batches = split_batches([pa.record_batch({"text": column})], "text")
    batch_sets = (shingle_sets(batch["text"], rule.shingle_words) for batch in batches)
    hashes, sizes = map(
        np.concatenate, zip(*((sets.values, sets.lengths) for sets in batch_sets))
    )
    order = np.argsort(hashes)
    shingle_ids = np.empty(len(hashes), np.int32)
    shingle_ids[order] = np.cumsum(run_start_mask(hashes[order]), dtype=np.int32)
    return _SetComparison(Ragged.of_lengths(shingle_ids, sizes), rule)


class _SetComparison:
    """Exact Jaccard comparison of shingle id sets, with prefix filtering to skip pairs that cannot be similar."""

    def __init__(self, sets: Ragged, rule: NearDuplicateRule) -> None:
        self._sets = sets
        self._sizes = sets.lengths
        self._rule = rule
        self._in_row = np.zeros(len(sets.values) + 1, bool)
        self._prefixes: Ragged | None = None

    def __call__(self, row: int, others: np.ndarray) -> np.ndarray:
        is_similar = (
            self._possible(row, others)
            if len(others) > _SMALL_GROUP_TEXTS
            else np.ones(len(others), bool)
        )
        if is_similar.any():
            is_similar[np.flatnonzero(is_similar)] = self.in_full(
                row, others[is_similar]
            )
        return is_similar

    def in_full(self, row: int, others: np.ndarray) -> np.ndarray:
        query_set = self._sets.row(row)
        other_sets = self._sets.take(others)
        self._in_row[query_set] = True
        overlap = Ragged(self._in_row[other_sets.values], other_sets.offsets).sums()
        self._in_row[query_set] = False
        return 100 * overlap >= self._rule.min_percent * (
            len(query_set) + other_sets.lengths - overlap
        )

    def _possible(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return a mask of the `others` that may be similar to `row`, using the prefix and positional filters.

        At the rarest shingle that two similar sets share, each set's size bound must be at least the other's size.
        """
        if self._prefixes is None:
            self._index_prefixes()
        shingles, size_bounds = np.divmod(self._prefixes.row(row), 1 << 32)
        starts, ends = (
            np.searchsorted(self._keys, (shingles << 32) + size)
            for size in (self._sizes[row], 1 << 32)
        )
        if (ends - starts).sum() > self._sizes[others].sum():
            return np.ones(len(others), bool)
        matched_rows = self._holders[concat_ranges(starts, ends - starts)]
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[
            matched_rows[
                self._sizes[matched_rows] <= np.repeat(size_bounds, ends - starts)
            ]
        ] = True
        return is_candidate[others]

    def _index_prefixes(self) -> None:
        """Encode each set's rarest shingles as `shingle << 32 | size_bound` and build a sorted inverted index."""
        (shingles, offsets), min_percent = self._sets, self._rule.min_percent
        by_frequency = Ragged(np.bincount(shingles)[shingles] << 32 | shingles, offsets)
        for i in range(len(self._sizes)):
            by_frequency.row(i).sort()
        prefix_lengths = (100 - min_percent) * self._sizes // 100 + (self._sizes > 0)
        sizes = np.repeat(self._sizes, prefix_lengths)
        prefix_shingles = (
            by_frequency.values[concat_ranges(offsets[:-1], prefix_lengths)]
            & 0xFFFFFFFF
        )
        keys = (
            prefix_shingles << 32
            | _scaled_size_bound(
                sizes - concat_ranges(0, prefix_lengths), sizes, self._rule
            )
            // min_percent
        )
        order = np.argsort(keys)
        self._prefixes = Ragged.of_lengths(keys, prefix_lengths)
        self._keys, self._holders = keys[order], self._prefixes.rows_at(order)
