"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first `window` bytes only, in most-significant-digit passes of eight bytes each.
Singleton groups are dropped along the way, so the remaining groups are exactly the repeated windows.

To distribute the sort, suffixes are partitioned into buckets by their window's minimizer: the minimum hash of its
fixed-length substrings. Equal windows share a minimizer, as do dozens of adjacent suffixes, which are therefore
shuffled as one text *segment* instead of one row each. Hashes only partition suffixes; equality is checked on bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.arrays import (
    Ragged,
    sliding_words64,
    group_start_mask,
    mix64,
    concat_ranges,
    run_start_mask,
    split_batches,
    rebatch_by_group,
)
from tastemesh.llm.frames import (
    colocate_by_key,
    id_column,
    map_batches,
    stored,
    text_column,
)
from tastemesh.operators.joins import union_all

# Composite key that identifies a document and defines the corpus sort order.
_DOCUMENT_KEY = ["place", "content"]
_PART_KEY = ["bucket", "part"]
_NULL_ID_SENTINEL = 2**63 - 1
_MAX_SEGMENT_LENGTH = 4096
_HASH_BATCH_SIZE = 32 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Dropping singletons copies all remaining suffixes, so defer it until singletons exceed this fraction.
_SINGLETON_FRACTION = 0.1

_SEGMENT_SCHEMA = (
    "place long, content long, start int, suffixes int, bucket long, periodic boolean"
)
_SORTED_SCHEMA = "place long, content long, start int, suffixes int, undecided binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeated_spans(
    documents: DataFrame, window: int = 100, bucket_suffixes: int = 400_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `window`-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a lower id, or at a lower offset in the same document. Matches may overlap but
    never cross documents. Returns, per row, `doc_id, n_bytes, removed` (maximal byte ranges, end exclusive),
    `kept_bytes` and `text`, which is `kept_bytes` decoded with U+FFFD in place of partially removed characters.

    Rows with the same id and text count as one document, and each row gets that document's result. Different texts with
    the same id are ordered by hash, and null ids sort last. `bucket_suffixes` bounds per-task memory and does not
    affect the result.
    """
    if window < 1 or bucket_suffixes < 2:
        raise ValueError("window must be at least 1 and bucket_suffixes at least 2")
    corpus_df = documents.select(
        id_column(),
        F.coalesce(id_column(), F.lit(_NULL_ID_SENTINEL)).alias("place"),
        F.xxhash64(text_column()).alias("content"),
        text_column().cast("binary").alias("bytes"),
    )
    repeats_df = _find_repeated_suffixes(
        _find_candidate_segments(corpus_df, window, bucket_suffixes),
        window,
        bucket_suffixes,
    )
    doc_repeats_df = repeats_df.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "suffixes")).alias("repeats")
    )
    joined_df = corpus_df.join(doc_repeats_df, _DOCUMENT_KEY, "left").select(
        "doc_id", "bytes", "repeats"
    )
    result_df = map_batches(
        joined_df, partial(_remove_spans_in_batches, window=window), _RESULT_SCHEMA
    )
    return result_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes of `data` at `starts` by their first `depth` bytes, within each group.

    `is_group_start` marks the first suffix of each group. Returns the start offsets and group-start mask for the groups
    of two or more suffixes that are equal up to that depth.
    """
    digits_at = sliding_words64(data, ">u8").astype(np.uint64)
    starts, is_group_start = _drop_singleton_groups(starts, is_group_start)
    for offset in range(0, depth, 8):
        digits = digits_at[offset:][starts]
        if offset + 8 > depth:
            digits >>= np.uint64(8 * (offset + 8 - depth))
        mismatches = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if not len(mismatches):
            continue
        # Skip groups whose suffixes all share this digit, as most do after the first pass.
        boundaries = np.flatnonzero(np.append(is_group_start, True))
        groups = np.searchsorted(boundaries, mismatches) - 1
        groups = groups[run_start_mask(groups)]
        sizes = boundaries[groups + 1] - boundaries[groups]
        unsorted_indices = concat_ranges(boundaries[groups], sizes)
        sorted_indices = unsorted_indices[
            np.lexsort((digits[unsorted_indices], np.repeat(groups, sizes)))
        ]
        starts[unsorted_indices] = starts[sorted_indices]
        is_group_start[unsorted_indices[run_start_mask(digits[sorted_indices])]] = True
        if _SINGLETON_FRACTION * len(is_group_start) < np.count_nonzero(
            is_group_start[1:] & is_group_start[:-1]
        ):
            starts, is_group_start = _drop_singleton_groups(starts, is_group_start)
    return _drop_singleton_groups(starts, is_group_start)


def _drop_singleton_groups(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop groups that contain only one suffix."""
    keep_indices = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
    return starts[keep_indices], is_group_start[keep_indices]


def _substring_lengths(window: int) -> Iterator[int]:
    """Yield the minimizer substring length for each round: at most half of `window`, then doubling up to `window`."""
    length = 1 << max(window.bit_length() - 2, 0)
    while True:
        yield length
        length = min(2 * length, window)


def _find_candidate_segments(
    corpus_df: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    """Return the segments that may contain a repeated window. Text bytes are attached only to these candidates."""
    split_fn = partial(
        _split_into_segments,
        window=window,
        length=next(_substring_lengths(window)),
        with_bytes=False,
    )
    segments_df = map_batches(
        corpus_df.select(*_DOCUMENT_KEY, F.lit(0).alias("start"), "bytes"),
        split_fn,
        _SEGMENT_SCHEMA,
    )
    segment_list = F.collect_list(
        F.struct("start", "suffixes", "bucket", "parts")
    ).alias("stretches")
    doc_segments_df = stored(
        _filter_candidate_segments(segments_df, bucket_suffixes)
        .distinct()
        .groupBy(*_DOCUMENT_KEY)
        .agg(segment_list)
    )
    candidates_df = corpus_df.join(doc_segments_df, _DOCUMENT_KEY).select(
        *_DOCUMENT_KEY, "bytes", F.inline("stretches")
    )
    return candidates_df.withColumn(
        "bytes",
        F.substring("bytes", F.col("start") + 1, F.col("suffixes") + window - 1),
    )


def _filter_candidate_segments(
    segments_df: DataFrame, bucket_suffixes: int
) -> DataFrame:
    """Drop segments that cannot match another segment or themselves, and add each bucket's partition count, `parts`."""
    buckets_df = segments_df.groupBy("bucket").agg(
        ((F.count("*") > 1) | F.bool_or("periodic")).alias("contested"),
        F.ceil(F.sum("suffixes") / bucket_suffixes).alias("parts"),
    )
    return segments_df.drop("periodic").join(
        stored(buckets_df.where("contested").drop("contested")), "bucket"
    )


def _find_repeated_suffixes(
    segments_df: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    """Return runs of suffixes whose window also starts earlier in the corpus.

    Skewed buckets are salted into partitions that are sorted separately. The first occurrence of a window in each
    partition is then unresolved, and is re-bucketed by a minimizer over longer substrings. Once the substring is the
    whole window, a bucket has one row per partition of the previous round.
    """
    repeat_dfs = []
    for length in islice(_substring_lengths(window), 1, None):
        salt = F.pmod(
            F.xxhash64(*_DOCUMENT_KEY, "start", F.lit(len(repeat_dfs))), F.col("parts")
        )
        partitioned_df = colocate_by_key(
            segments_df.withColumn("part", salt), _PART_KEY, *_DOCUMENT_KEY, "start"
        )
        result_df = stored(
            map_batches(
                partitioned_df, partial(_sort_buckets, window=window), _SORTED_SCHEMA
            )
        )
        repeat_dfs.append(result_df.where("undecided IS NULL"))
        unresolved_df = result_df.where("undecided IS NOT NULL").withColumnRenamed(
            "undecided", "bytes"
        )
        if unresolved_df.isEmpty():
            break
        split_fn = partial(
            _split_into_segments, window=window, length=length, with_bytes=True
        )
        segments_df = _filter_candidate_segments(
            map_batches(unresolved_df, split_fn, f"{_SEGMENT_SCHEMA}, bytes binary"),
            bucket_suffixes,
        )
    return union_all(*repeat_dfs)


def _compute_minimizers(
    data: np.ndarray, window: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer of each window of `data`, and whether the window's last substring has that hash."""
    hashed_length = min(length, 8)
    hashes = sliding_words64(data)[: len(data) - hashed_length + 1] & np.uint64(
        256**hashed_length - 1
    )
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        left = hashes[:-step]
        hashes = (left ^ left >> np.uint64(32)) * _HASH_MULTIPLIER + hashes[step:]
        hashed_length += step
    hashes = mix64(hashes)
    minimizers = hashes
    num_covered = 1
    num_substrings = window - length + 1
    while num_covered < num_substrings:
        step = min(num_covered, num_substrings - num_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    return minimizers, hashes[num_substrings - 1 :] == minimizers


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, length: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. Only a `periodic` segment, whose minimizer recurs, can contain a window twice."""
    for batch in split_batches(batches, "bytes"):
        texts = Ragged.of_bytes(batch["bytes"])
        has_full_window = np.ones(len(texts.values), bool)
        tail_lengths = np.minimum(texts.lengths, window - 1)
        has_full_window[
            concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
        ] = False
        is_forced_split = np.zeros(len(has_full_window), bool)
        split_counts = -(-texts.lengths // _MAX_SEGMENT_LENGTH)
        boundaries = np.repeat(
            texts.offsets[:-1], split_counts
        ) + _MAX_SEGMENT_LENGTH * concat_ranges(0, split_counts)
        is_forced_split[boundaries] = True

        chunk_starts = boundaries[run_start_mask(boundaries // _HASH_BATCH_SIZE)]
        for begin, end in zip(chunk_starts, [*chunk_starts[1:], len(has_full_window)]):
            if not has_full_window[begin:end].any():
                continue
            buckets, ends_with_minimizer = _compute_minimizers(
                texts.values[begin : end + window - 1], window, length
            )
            chunk_slice = slice(begin, begin + len(buckets))
            is_segment_start = (
                run_start_mask(buckets, has_full_window[chunk_slice])
                | is_forced_split[chunk_slice]
            )
            starts = np.flatnonzero(is_segment_start)
            is_valid = has_full_window[begin + starts]
            positions = begin + starts[is_valid]
            counts = np.diff(starts, append=len(buckets))[is_valid]
            columns = _build_location_columns(batch, texts, positions, counts) | {
                "bucket": buckets[starts[is_valid]].view(np.int64),
                "periodic": np.logical_or.reduceat(
                    ends_with_minimizer & ~is_segment_start, starts
                )[is_valid],
            }
            if with_bytes:
                columns["bytes"] = _extract_bytes(texts, positions, counts + window - 1)
            yield pa.record_batch(columns)


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sort each bucket's suffixes. Segments arrive in corpus order, so the earliest of equal windows comes first."""

    def deduplicate(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(group_start_mask(batch, [*_DOCUMENT_KEY, "start"]))

    for batch in map(
        deduplicate,
        rebatch_by_group(map(deduplicate, split_batches(batches, "bytes")), _PART_KEY),
    ):
        segments = Ragged.of_bytes(batch["bytes"])
        counts = batch["suffixes"].to_numpy()
        suffixes = Ragged.of_lengths(
            concat_ranges(segments.offsets[:-1], counts), counts
        )
        is_group_start = np.zeros(len(suffixes.values), bool)
        is_group_start[suffixes.offsets[:-1][group_start_mask(batch, _PART_KEY)]] = True
        starts, is_group_start = sort_suffixes(
            segments.values, suffixes.values, is_group_start, window
        )

        is_repeated = np.zeros(len(segments.values), bool)
        is_repeated[starts[~is_group_start]] = True
        begins, ends = _find_marked_runs(is_repeated, segments.offsets)
        resolved_columns = {"undecided": pa.nulls(len(begins), pa.binary())}
        yield pa.record_batch(
            _build_location_columns(batch, segments, begins, ends - begins)
            | resolved_columns
        )

        in_salted_bucket = np.zeros_like(is_repeated)
        in_salted_bucket[
            suffixes.values[np.repeat(batch["parts"].to_numpy() > 1, counts)]
        ] = True
        begins, ends = _find_marked_runs(
            in_salted_bucket & ~is_repeated, segments.offsets
        )
        unresolved_columns = {
            "undecided": _extract_bytes(segments, begins, ends - begins + window - 1)
        }
        yield pa.record_batch(
            _build_location_columns(batch, segments, begins, ends - begins)
            | unresolved_columns
        )


def _build_location_columns(
    batch: pa.RecordBatch, texts: Ragged, positions: np.ndarray, counts: np.ndarray
) -> dict:
    """Build the document key, start offset and suffix count columns for runs of suffixes at `positions` in `texts`."""
    rows = texts.rows_at(positions)
    starts = batch["start"].to_numpy()[rows] + positions - texts.offsets[rows]
    run_columns = {
        "start": starts.astype(np.int32),
        "suffixes": counts.astype(np.int32),
    }
    return {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | run_columns


def _extract_bytes(
    texts: Ragged, positions: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return Ragged.of_lengths(
        texts.values[concat_ranges(positions, lengths)], lengths
    ).to_binary()


def _find_marked_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true values in `mask`, split at `boundaries`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes"):
        texts = Ragged.of_bytes(batch["bytes"])
        repeats = batch["repeats"].flatten()
        counts = batch["repeats"].value_lengths().fill_null(0).to_numpy()
        starts = (
            np.repeat(texts.offsets[:-1], counts) + repeats.field("start").to_numpy()
        )
        coverage_deltas = np.zeros(len(texts.values) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + repeats.field("suffixes").to_numpy() + window - 1] -= 1
        is_removed = np.cumsum(coverage_deltas, out=coverage_deltas)[:-1] > 0

        begins, ends = _find_marked_runs(is_removed, texts.offsets)
        doc_offsets = texts.offsets[texts.rows_at(begins)]
        spans = pa.StructArray.from_arrays(
            [begins - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        kept_bytes = Ragged.of_lengths(
            texts.values[~is_removed], Ragged(~is_removed, texts.offsets).sums()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "removed": Ragged(
                    spans, np.searchsorted(begins, texts.offsets)
                ).to_lists(),
                "kept_bytes": kept_bytes.to_binary(),
            }
        )
