"""Score documents with a byte-level language model trained on the corpus, alongside a word-frequency baseline.

Both models split a text into words, lowercase ASCII letters and append an end-of-text marker. The byte model reads the
words joined by single spaces.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.arrays import Ragged, sliding_words64, concat_ranges
from tastemesh.llm.context_tree import MAX_DEPTH, SUBTREE_DEPTH, compute_code_lengths
from tastemesh.llm.frames import id_column
from tastemesh.llm.key_counts import KeyLookupTable, count_keys, sum_per_document
from tastemesh.llm.words import locate_words, word_hashes

_END_TOKEN = 0
# Words never contain a line feed, so it can serve as the end-of-text marker and pad the context before the first byte.
_END_BYTE = ord("\n")


def score_documents(
    documents: DataFrame,
    held_out: Column,
    depth: int = 4,
    smoothing: float = 0.1,
    frequent_keys: int = 500_000,
) -> DataFrame:
    """Train on the rows where `held_out` is false, then score every row.

    Returns `doc_id, held_out` and
    - `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and `base_score`: the log10 probability of the
      tokens under a unigram model, with `smoothing` added to each count, including that of a single unknown token;
    - `score`, `n_bytes` and `bits_per_byte`: the log10 probability and code length under context-tree weighting
      with contexts of up to `depth` bytes. The model is not updated during scoring.

    A null `held_out` is treated as true. An empty or null text consists of just the end-of-text marker. Duplicate rows
    are trained on and scored once per occurrence, and ids are passed through unchanged. With no training data, each
    byte costs eight bits. `frequent_keys` limits the broadcast size of each model and does not affect the result.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    corpus = documents.select(
        id_column(), F.coalesce(held_out, F.lit(True)).alias("held_out"), "text"
    )

    token_counts = count_keys(corpus, _tokenize)
    is_known = F.col("trained") > 0
    train_tokens, vocab_size = token_counts.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(is_known)
    ).first()
    probability = (F.col("trained") + smoothing) / (
        train_tokens + smoothing * (vocab_size + 1)
    )
    baseline = token_counts.withColumns(
        {
            "n_tokens": F.lit(1),
            "n_known": is_known.cast("int"),
            "base_score": F.log10(probability),
        }
    )

    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    byte_model = compute_code_lengths(
        count_keys(corpus, extract_ngrams), depth
    ).withColumn("n_bytes", F.lit(1))

    lookups = [
        KeyLookupTable(_tokenize, baseline.drop("trained")),
        KeyLookupTable(extract_ngrams, byte_model),
    ]
    return sum_per_document(corpus, lookups, frequent_keys).select(
        "doc_id",
        "held_out",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("bits") * -math.log10(2)).alias("score"),
        F.col("n_bytes").cast("long"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> Ragged:
    words = word_hashes(texts)
    return Ragged.of_lengths(
        np.insert(words.values.view(np.int64), words.offsets[1:], _END_TOKEN),
        words.lengths + 1,
    )


def _normalize_whitespace(texts: pa.Array) -> Ragged:
    """Return the bytes of each text's words, joined by single spaces."""
    data, starts, lengths = locate_words(texts)
    has_next = np.ones(len(lengths), bool)
    has_next[starts.offsets[1:][starts.lengths > 0] - 1] = False
    data[(starts.values + lengths)[has_next]] = ord(" ")
    words = Ragged.of_lengths(
        data[concat_ranges(starts.values, lengths + has_next)], lengths + has_next
    )
    return Ragged(words.values, words.offsets[starts.offsets])


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> Ragged:
    cleaned = _normalize_whitespace(texts)
    padded = np.insert(cleaned.values, np.repeat(cleaned.offsets, depth), _END_BYTE)
    positions = concat_ranges(
        cleaned.offsets[:-1] + depth * np.arange(len(texts)), cleaned.lengths + 1
    )
    return Ragged.of_lengths(
        (sliding_words64(padded, "<i8") & 256 ** (depth + 1) - 1)[positions],
        cleaned.lengths + 1,
    )
