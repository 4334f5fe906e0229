"""Align two tokenizations of the same texts, and count overlapping token pairs across the corpus.

A *shared boundary* is a byte offset at which a token ends in both tokenizations. Alignment groups are found by divide
and conquer: token end offsets near the midpoint of an interval are binary-searched in the other tokenization, a match
splits the interval, and both halves are processed recursively. An interval with no shared boundary inside it is a
group. Each recursion level is vectorized over all intervals in a batch.

A *link* is a pair of tokens, one from each tokenization, whose byte ranges overlap. Only id pairs are shuffled, never
texts or alignments.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.llm import bpe
from tastemesh.llm.arrays import (
    Ragged,
    from_varints,
    rebatch,
    concat_ranges,
    run_start_mask,
    split_batches,
    to_varints,
)
from tastemesh.llm.frames import id_column, map_batches, stored
from tastemesh.llm.key_counts import select_most_frequent
from tastemesh.llm.piece_model import PieceModel

_TOKENIZE_BATCH_BYTES = 1024 * 1024
_COUNT_BATCH_BYTES = 2 * 1024 * 1024
_BATCH_TOKENS = 128 * 1024

_IDS = ["a_ids", "b_ids"]
_SIZES = ["a_sizes", "b_sizes"]
# Prefix of each id in a formatted alignment: empty at the start of a row, else the group, side or token separator.
_SEPARATORS = ["", ";", "|", ","]


@dataclass(frozen=True)
class Side:
    """A tokenizer and the bytes of each token id. Its tokens should decode to the text with a leading space."""

    encode: Callable[[pa.Array], pa.ListArray]
    token_bytes: Ragged

    @classmethod
    def byte_level(cls, vocabulary: bpe.Vocabulary) -> "Side":
        """Wrap a byte-level BPE tokenizer, treating special token strings as plain text."""
        encoder = bpe.Encoder(replace(vocabulary, added_ids={}))
        return cls(lambda texts: encoder(_prepend_space(texts)), vocabulary.token_bytes)

    @classmethod
    def pieces(cls, model: PieceModel) -> "Side":
        """Wrap a SentencePiece tokenizer, which adds the leading space itself."""
        return cls(replace(model, prefix=" ").encode, model.token_bytes)

    def ends(self, ids: Ragged) -> np.ndarray:
        """Return 0 followed by the end byte offset of each token, cumulative across all rows."""
        return np.concatenate(
            [[0], np.cumsum(self.token_bytes.lengths.take(ids.values))]
        )

    def spelled(self, tokens: pa.ListArray) -> pa.Array:
        ids = Ragged.of_lists(tokens)
        decoded = Ragged.of_bytes(self.token_bytes.to_binary().take(ids.values))
        return Ragged(decoded.values, decoded.offsets[ids.offsets]).to_binary()


def align(documents: DataFrame, a: Side, b: Side, spelled: bool = False) -> DataFrame:
    """Return `doc_id, a_ids, b_ids, a_sizes, b_sizes, links` for every row. Sizes are token counts per group.

    `links` holds the row's linked id pairs, packed for `count_links` and `score_links`. If `spelled` is set, a
    `groups` column formats the groups as text, such as `1,2|7;3|8,9`. All token columns are empty if the text is null,
    empty or invalid UTF-8, or if either tokenization does not round-trip. `doc_id` is only passed through, so it may
    be null or duplicated.
    """
    texts = documents.select(
        id_column(), F.nullif(F.try_validate_utf8("text"), F.lit("")).alias("text")
    )
    array_fields = [f"{name} array<int>" for name in (*_IDS, *_SIZES)]
    schema = ", ".join(
        ["doc_id long", *array_fields, "links binary", *["groups string"] * spelled]
    )
    return map_batches(
        texts, partial(_align_batches, a=a, b=b, spelled=spelled), schema
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return `a_id, b_id, documents, best`: each pair's document frequency, and whether it is highest for its `a_id`.

    Duplicate rows are counted separately, and several pairs may tie for `best`.
    """
    partial_counts = map_batches(
        aligned.select("links"),
        _count_links_in_batches,
        "a_id int, b_id int, documents long",
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    # Each window partition is bounded by the size of the other vocabulary.
    return counts.withColumn(
        "best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(aligned: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Replace ids, sizes and links with corpus frequency metrics for each row's links. Other columns pass through.

    `n_links` counts the links, `n_best` counts those marked `best` by `count_links`, and `count_sum` sums their
    `documents`. All three are 0 for a row without tokens, and overwrite existing columns of the same name. Up to
    `max_broadcast_rows` of the most frequent pairs are broadcast and the rest are joined; this does not affect the
    result.
    """
    metric_cols = ["n_links", "n_best", "count_sum"]
    passthrough_cols = aligned.drop(*_IDS, *_SIZES, "links", *metric_cols).columns
    links_df = stored(
        aligned.select(
            "links",
            *(
                aligned[name].alias(f"passed_{i}")
                for i, name in enumerate(passthrough_cols)
            ),
        )
    )
    pair_key = F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")
    counts = stored(
        count_links(links_df).select(
            pair_key.alias("pair"), F.col("documents").alias("uses"), "best"
        )
    )
    frequent_pairs = aligned.sparkSession.sparkContext.broadcast(
        select_most_frequent(counts, max_broadcast_rows).toArrow()
    )

    added_cols = {name: F.lit(0).cast("long") for name in metric_cols} | {
        "rare": F.lit(None).cast("array<long>")
    }
    partial_scores = map_batches(
        links_df,
        partial(_sum_frequent_link_scores, head=frequent_pairs),
        links_df.drop("links").withColumns(added_cols).schema,
    )
    partial_scores = stored(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    frequent_pairs.destroy()

    rare_links = partial_scores.select("row", F.explode("rare").alias("pair")).join(
        counts, "pair"
    )
    rare_scores = rare_links.groupBy("row").agg(
        F.count_if("best").alias("rare_best"), F.sum("uses").alias("rare_sum")
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        *(F.col(f"passed_{i}").alias(name) for i, name in enumerate(passthrough_cols)),
        "n_links",
        (F.col("n_best") + F.zeroifnull("rare_best")).alias("n_best"),
        (F.col("count_sum") + F.zeroifnull("rare_sum")).alias("count_sum"),
    )


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, known_boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values common to two ascending arrays, in each array.

    `known_boundaries` holds indices into `a_ends` that are already known to match, such as its first and last.
    """
    a_to_b = np.full(len(a_ends), -1)
    a_to_b[known_boundaries] = np.searchsorted(b_ends, a_ends[known_boundaries])

    def split_intervals(low: np.ndarray, high: np.ndarray) -> None:
        splittable = np.flatnonzero(high - low > 1)
        if len(splittable):
            low, high = low[splittable], high[splittable]
            a_indices, b_indices = _find_boundaries_near_midpoint(
                a_ends, b_ends, low, high
            )
            matched = np.flatnonzero(b_indices >= 0)
            low = low[matched]
            a_indices = a_indices[matched]
            high = high[matched]
            a_to_b[a_indices] = b_indices[matched]
            split_intervals(
                np.column_stack([low, a_indices]).ravel(),
                np.column_stack([a_indices, high]).ravel(),
            )

    split_intervals(known_boundaries[:-1], known_boundaries[1:])
    a_boundaries = np.flatnonzero(a_to_b >= 0)
    return a_boundaries, a_to_b[a_boundaries]


def _find_boundaries_near_midpoint(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `a_ends` and `b_ends` indices of a shared boundary in each interval. The latter is -1 if none exists.

    The search starts at the middle token and doubles its radius until it finds a match or covers the interval.
    """

    def find_in_b(indices: np.ndarray) -> np.ndarray:
        ends = a_ends[indices]
        insertion_points = np.searchsorted(b_ends, ends)
        return np.where(b_ends[insertion_points] == ends, insertion_points, -1)

    a_indices = (low + high) >> 1
    b_indices = find_in_b(a_indices)
    pending = np.flatnonzero((b_indices < 0) & (high - low > 2))
    radius = 1
    while len(pending):
        first, last = low[pending] + 1, high[pending] - 1
        start = np.maximum(a_indices[pending] - radius, first)
        counts = np.minimum(a_indices[pending] + radius, last) - start + 1
        probes = concat_ranges(start, counts)
        matches = find_in_b(probes)
        hits = np.flatnonzero(matches >= 0)
        hit_intervals = np.repeat(pending, counts)[hits]
        a_indices[hit_intervals], b_indices[hit_intervals] = probes[hits], matches[hits]
        pending = pending[(b_indices[pending] < 0) & (counts <= last - first)]
        radius = 2 * radius
    return a_indices, b_indices


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(texts, 0, 0, " ")


def _align_batches(
    batches: Iterator[pa.RecordBatch], a: Side, b: Side, spelled: bool
) -> Iterator[pa.RecordBatch]:
    token_ids = range(
        max(len(side.token_bytes.lengths) for side in (a, b)) if spelled else 0
    )
    id_strings = pa.array(
        (
            f"{separator}{token_id}"
            for token_id in token_ids
            for separator in _SEPARATORS
        ),
        pa.binary(),
    )
    for batch in split_batches(
        _tokenize_batches(batches, a, b), "a_ids", _BATCH_TOKENS
    ):
        a_ids, b_ids = (Ragged.of_lists(batch[name]) for name in _IDS)
        ends = a.ends(a_ids), b.ends(b_ids)
        boundaries = find_shared_boundaries(*ends, a_ids.offsets)
        group_offsets = np.searchsorted(boundaries[0], a_ids.offsets)
        for name, indices in zip(_SIZES, boundaries):
            batch = batch.append_column(
                name,
                Ragged(np.diff(indices).astype(np.int32), group_offsets).to_lists(),
            )
        batch = batch.append_column("links", _pack_links(_links(a_ids, b_ids, *ends)))
        yield (
            batch.append_column(
                "groups", _format_alignment(a_ids, b_ids, *boundaries, id_strings)
            )
            if spelled
            else batch
        )


def _format_alignment(
    a_ids: Ragged,
    b_ids: Ragged,
    a_boundaries: np.ndarray,
    b_boundaries: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    """Format each row's groups by interleaving the ids and looking up each separator-prefixed id in `id_strings`."""
    row_offsets = a_ids.offsets + b_ids.offsets
    separator_codes = np.full(row_offsets[-1] + 1, _SEPARATORS.index(","), np.int32)
    (
        separator_codes[a_boundaries + b_boundaries],
        separator_codes[a_boundaries[1:] + b_boundaries[:-1]],
        separator_codes[row_offsets],
    ) = map(_SEPARATORS.index, (";", "|", ""))
    ids = np.empty(row_offsets[-1], np.int32)
    ids[concat_ranges(a_boundaries[:-1] + b_boundaries[:-1], np.diff(a_boundaries))] = (
        a_ids.values
    )
    ids[concat_ranges(a_boundaries[1:] + b_boundaries[:-1], np.diff(b_boundaries))] = (
        b_ids.values
    )
    text = Ragged.of_bytes(
        id_strings.take(len(_SEPARATORS) * ids + separator_codes[:-1])
    )
    return Ragged(text.values, text.offsets[row_offsets]).to_binary().view(pa.string())


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], a: Side, b: Side
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", _TOKENIZE_BATCH_BYTES):
        expected = _prepend_space(batch["text"]).cast(pa.binary())
        tokens = [side.encode(batch["text"]) for side in (a, b)]
        is_lossless = pc.and_(
            *(
                pc.equal(side.spelled(ids), expected)
                for side, ids in zip((a, b), tokens)
            )
        )
        valid_tokens = (
            pc.if_else(is_lossless.fill_null(False), ids, pa.scalar([], ids.type))
            for ids in tokens
        )
        yield pa.record_batch([batch["doc_id"], *valid_tokens], ["doc_id", *_IDS])


def _links(
    a_ids: Ragged, b_ids: Ragged, a_ends: np.ndarray, b_ends: np.ndarray
) -> Ragged:
    """Return each row's links as `a_id << 32 | b_id`, one per span between adjacent token boundaries of either side."""
    start_flags = np.zeros(a_ends[-1], np.uint8)
    start_flags[a_ends[:-1]] = 1
    start_flags[b_ends[:-1]] += 2
    span_starts = np.flatnonzero(start_flags != 0)
    side_bits = start_flags[span_starts]
    left = a_ids.values[np.cumsum(side_bits & 1, dtype=int) - 1]
    right = b_ids.values[np.cumsum(side_bits >> 1, dtype=int) - 1]
    return Ragged(
        left.astype(np.int64) << 32 | right,
        np.searchsorted(span_starts, a_ends[a_ids.offsets]),
    )


def _pack_links(links: Ragged) -> pa.Array:
    """Varint-encode each row's distinct pairs as `a_id, b_id, occurrences`. Long lists are costly to store and read."""
    for row_index in range(len(links.offsets) - 1):
        links.row(row_index).sort()
    is_run_start = run_start_mask(links.values)
    is_run_start[links.offsets[:-1][links.lengths > 0]] = True
    pairs, offsets = links.where(is_run_start)
    occurrences = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    triples = np.column_stack([pairs >> 32, pairs & 0xFFFFFFFF, occurrences]).astype(
        np.int32
    )
    return to_varints(Ragged(triples.ravel(), 3 * offsets)).to_binary()


def _unpack_links(column: pa.Array) -> tuple[Ragged, np.ndarray]:
    values, offsets = from_varints(Ragged.of_bytes(column))
    a_ids, b_ids, occurrences = values.reshape(-1, 3).T.astype(np.int64)
    return Ragged(a_ids << 32 | b_ids, offsets // 3), occurrences


def _count_links_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "links", _COUNT_BATCH_BYTES):
        pairs, counts = np.unique(
            _unpack_links(batch["links"])[0].values, return_counts=True
        )
        a_id = (pairs >> 32).astype(np.int32)
        b_id = pairs.astype(np.int32)
        yield pa.record_batch({"a_id": a_id, "b_id": b_id, "documents": counts})


def _sum_frequent_link_scores(
    batches: Iterator[pa.RecordBatch], head: Broadcast
) -> Iterator[pa.RecordBatch]:
    index = pd.Index(head.value["pair"].to_numpy())
    # `get_indexer` returns -1 for a missing pair, which selects the appended zero.
    is_best, doc_counts = (
        np.append(head.value[name].to_numpy(), 0) for name in ("best", "uses")
    )
    for batch in split_batches(batches, "links"):
        (pairs, offsets), occurrences = _unpack_links(batch["links"])
        positions = index.get_indexer(pairs)
        metric_weights = {
            "n_links": 1,
            "n_best": is_best[positions],
            "count_sum": doc_counts[positions],
        }
        result = batch.drop_columns("links")
        for name, weight in metric_weights.items():
            result = result.append_column(
                name, pa.array(Ragged(weight * occurrences, offsets).sums())
            )
        rare_counts = Ragged(occurrences * (positions < 0), offsets)
        rare_pairs = Ragged.of_lengths(
            np.repeat(pairs, rare_counts.values), rare_counts.sums()
        )
        yield result.append_column("rare", rare_pairs.to_lists())
