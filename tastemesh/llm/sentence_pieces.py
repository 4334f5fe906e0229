"""SentencePiece encoding and decoding via a lookup table of distinct chunks, matching the output of `sentencepiece`.

No piece extends from a word across the next whitespace marker, so a text's token ids are the concatenated ids of its
marker-prefixed words. The corpus is split into these *chunks*, each distinct chunk is segmented once, and the ids are
joined back by position.

A plain join would shuffle one row per word, heavily skewed towards a few keys. Instead, the most frequent rows of the
table (the *head*) are broadcast as a bounded cache, and each document is shuffled as its *layout*: the cache index of
the chunk at each position, in about two bytes. Cache misses are repartitioned by chunk and segmented within each
partition, and their ids are joined back to the layouts.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.arrays import (
    Ragged,
    from_varints,
    rebatch,
    concat_ranges,
    split_batches,
    to_varints,
)
from tastemesh.llm.frames import id_column, map_batches, stored
from tastemesh.llm.key_counts import select_most_frequent
from tastemesh.llm.piece_model import CONTROL, PieceModel

# Longer chunks are not cached, which bounds the size of the broadcast in bytes.
_MAX_CACHED_CHUNK_BYTES = 32
_LOOKUP_BYTES = 6 * 1024 * 1024
_BATCH_TOKENS = 256 * 1024
_CACHE_MISS = 0

_ROW_KEY_COLUMNS = ["id", "content"]
_ROW_KEY_SCHEMA = "id long, content long"

# Sentinel bytes that never occur in UTF-8. During decoding, the first marks a control id and the second represents a
# literal occurrence of either byte.
_CONTROL_BYTE, _INVALID_BYTE = b"\xff", b"\xfe"
_UNDECODED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def build_chunk_table(
    documents: DataFrame, model: PieceModel, head_rows: int | None = None
) -> DataFrame:
    """Return `chunk, uses, ids` for each distinct chunk of `text`, or for at most `head_rows` short, frequent chunks.

    The whitespace marker is represented as a space.
    """
    texts = documents.select(F.make_valid_utf8("text").alias("text"))
    batch_counts = map_batches(
        texts, partial(_count_chunks, model=model), "chunk string, uses long"
    )
    counts = batch_counts.groupBy("chunk").agg(F.sum("uses").alias("uses"))
    if head_rows is not None:
        counts = select_most_frequent(
            stored(counts.where(F.octet_length("chunk") <= _MAX_CACHED_CHUNK_BYTES)),
            head_rows,
        )
    return map_batches(
        counts,
        partial(_segment_chunks, model=model),
        "chunk string, uses long, ids array<int>",
    )


def encode(
    documents: DataFrame,
    model: PieceModel,
    add_begin: bool = False,
    add_end: bool = False,
    head_rows: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id, token_ids` for every row. `head_rows` limits the broadcast size and does not affect the result.

    A null or empty text yields only the requested control ids. A control piece that appears literally in a text is
    encoded as plain text, and invalid UTF-8 bytes are treated as U+FFFD. Document ids are passed through unchanged, so
    they may be null or duplicated.

    With a unigram model, a chunk gets the same ids regardless of its position. `sentencepiece` accumulates rounding
    error in a running score over the whole text, so it may choose a different segmentation when two are otherwise tied.
    """
    controls = [model.begin_id] * add_begin, [model.end_id] * add_end
    if any(
        token_id >= len(model.types)
        for control_ids in controls
        for token_id in control_ids
    ):
        raise ValueError("the model has no such control piece")
    head = (
        build_chunk_table(documents, model, head_rows)
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    sc = documents.sparkSession.sparkContext
    head_chunks, head_ids = (
        sc.broadcast(head[name].combine_chunks()) for name in ("chunk", "ids")
    )

    texts = documents.select(id_column(), F.make_valid_utf8("text").alias("text"))
    texts = texts.withColumns(
        {"id": F.zeroifnull("doc_id"), "content": F.xxhash64("text")}
    )
    build_layouts, find_misses = (
        partial(fn, model=model, head=head_chunks)
        for fn in (_build_chunk_layouts, _find_cache_misses)
    )
    layouts = map_batches(
        texts, build_layouts, f"{_ROW_KEY_SCHEMA}, doc_id long, layout binary"
    )
    misses = map_batches(
        texts, find_misses, f"{_ROW_KEY_SCHEMA}, position int, chunk string"
    )
    by_chunk = misses.hint("rebalance", "chunk").sortWithinPartitions("chunk")
    encoded = map_batches(
        by_chunk,
        partial(_encode_cache_misses, model=model),
        f"{_ROW_KEY_SCHEMA}, position int, ids binary",
    )

    by_position = F.sort_array(F.collect_set(F.struct("position", "ids")))
    miss_ids = (
        encoded.repartition(*_ROW_KEY_COLUMNS)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(by_position["ids"].alias("filling"))
    )
    joined = layouts.join(miss_ids.hint("shuffle_hash"), _ROW_KEY_COLUMNS, "left").drop(
        *_ROW_KEY_COLUMNS
    )
    assemble = partial(
        _assemble_token_ids, model=model, head=head_ids, controls=controls
    )
    return map_batches(joined, assemble, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing one, without a shuffle.

    Control ids produce no text, and the leading whitespace marker added by encoding is stripped. Null and
    out-of-vocabulary ids are skipped, a null array is treated as empty, and each invalid UTF-8 byte becomes U+FFFD.
    """
    without_text = encoded.drop("text")
    schema = without_text.withColumn("text", F.lit(None).cast("string")).schema
    return map_batches(without_text, partial(_decode_batches, model=model), schema)


def _count_chunks(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", _LOOKUP_BYTES):
        yield pa.record_batch(
            model.chunks(batch["text"]).values.value_counts().flatten(),
            ["chunk", "uses"],
        )


def _segment_chunks(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "chunk"):
        yield batch.append_column("ids", model.segment(batch["chunk"]))


def _look_up_chunks(
    batches: Iterator[pa.RecordBatch], model: PieceModel, head: Broadcast
) -> Iterator[tuple[pa.RecordBatch, pa.Array, Ragged]]:
    """Yield each batch's key columns, its flattened chunks, and the 1-based cache indices of each row's chunks."""
    for batch in rebatch(batches, "text", _LOOKUP_BYTES):
        chunks = model.chunks(batch["text"])
        indices = (
            pc.index_in(chunks.values, head.value).fill_null(_CACHE_MISS - 1).to_numpy()
            + 1
        )
        yield batch.select([*_ROW_KEY_COLUMNS, "doc_id"]), chunks.values, Ragged(
            indices, chunks.offsets.to_numpy()
        )


def _build_chunk_layouts(
    batches: Iterator[pa.RecordBatch], model: PieceModel, head: Broadcast
) -> Iterator[pa.RecordBatch]:
    for keys, _, indices in _look_up_chunks(batches, model, head):
        yield keys.append_column("layout", to_varints(indices).to_binary())


def _find_cache_misses(
    batches: Iterator[pa.RecordBatch], model: PieceModel, head: Broadcast
) -> Iterator[pa.RecordBatch]:
    for keys, chunks, indices in _look_up_chunks(batches, model, head):
        misses = np.flatnonzero(indices.values == _CACHE_MISS)
        rows = indices.rows_at(misses)
        positions = pa.array(misses - indices.offsets[rows], pa.int32())
        row_keys = keys.select(_ROW_KEY_COLUMNS).take(rows)
        yield row_keys.append_column("position", positions).append_column(
            "chunk", chunks.take(misses)
        )


def _encode_cache_misses(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "chunk"):
        chunks = batch["chunk"].dictionary_encode()
        ids = to_varints(Ragged.of_lists(model.segment(chunks.dictionary))).to_binary()
        yield batch.drop_columns("chunk").append_column("ids", ids.take(chunks.indices))


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch],
    model: PieceModel,
    head: Broadcast,
    controls: tuple[list[int], list[int]],
) -> Iterator[pa.RecordBatch]:
    """Look up each position's token ids in the cache or, for misses, take them in order from the row's `filling`."""
    list_type = pa.list_(pa.int32())
    begin_ids, end_ids = (
        pa.array([control_ids], list_type) for control_ids in controls
    )
    cached_ids = pa.concat_arrays([begin_ids, head.value.cast(list_type), end_ids])
    for batch in split_batches(batches, "layout"):
        indices = from_varints(Ragged.of_bytes(batch["layout"]))
        miss_ids = from_varints(Ragged.of_bytes(batch["filling"].flatten())).to_lists()
        indices.values[indices.values == _CACHE_MISS] = len(cached_ids) + np.arange(
            len(miss_ids)
        )

        padded = Ragged.of_lengths(
            np.zeros(len(indices.values) + 2 * len(batch), np.int32),
            indices.lengths + 2,
        )
        padded.values[concat_ranges(padded.offsets[:-1] + 1, indices.lengths)] = (
            indices.values
        )
        padded.values[padded.offsets[1:] - 1] = len(cached_ids) - 1
        ids = pa.concat_arrays([cached_ids, miss_ids]).take(padded.values)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": model.concatenated(ids, padded.offsets),
            }
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    vocab_bytes = pc.replace_substring(
        model.token_bytes.to_binary(), _CONTROL_BYTE, _INVALID_BYTE
    )
    vocab_bytes = pc.if_else(model.types == CONTROL, _CONTROL_BYTE, vocab_bytes)

    def decode_row(ids: np.ndarray, row_bytes: np.ndarray) -> str:
        text = "".join(
            part.decode(errors="surrogateescape")
            for part in row_bytes.tobytes().split(_CONTROL_BYTE)
        )
        text = text[model.leading_markers(ids) :]
        return text if text.isascii() else _UNDECODED_BYTE_PATTERN.sub("�", text)

    for batch in split_batches(batches, "token_ids", _BATCH_TOKENS):
        ids = Ragged.of_lists(batch["token_ids"], null=-1)
        ids = ids.where((ids.values >= 0) & (ids.values < len(vocab_bytes)))
        token_bytes = Ragged.of_bytes(vocab_bytes.take(ids.values))
        text_bytes = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        decoded = [
            decode_row(ids.row(index), text_bytes.row(index))
            for index in range(len(batch))
        ]
        yield batch.append_column("text", pa.array(decoded, pa.string()))
