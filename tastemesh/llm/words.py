"""Vectorized tokenization, word shingling and MinHash signatures for batches of texts.

Texts are split into words on ASCII whitespace, and only A to Z are lowercased. Words and shingles are
represented by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa

from tastemesh.llm.arrays import (
    Ragged,
    sliding_words64,
    mix64,
    concat_ranges,
    run_start_mask,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def locate_words(texts: pa.Array) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return the lowercased bytes of all texts, each text's word start offsets into them, and the word lengths."""
    data, offsets = Ragged.of_bytes(texts)
    data = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return data, Ragged(starts, np.searchsorted(starts, offsets)), lengths


def word_hashes(texts: pa.Array) -> Ragged:
    """Return the word hashes of each text, in order."""
    data, starts, lengths = locate_words(texts)
    chunk_counts = (lengths + 7) // 8
    word_indices = np.repeat(np.arange(len(lengths)), chunk_counts)
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = lengths[word_indices] - chunk_offsets
    chunks = (
        sliding_words64(data)[starts.values[word_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    chunk_hashes = mix64(mix64(chunks) + remaining_bytes.view(np.uint64))
    return Ragged(
        Ragged.of_lengths(chunk_hashes, chunk_counts).sums(np.uint64), starts.offsets
    )


def shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's `width`-word shingles, in order. A shorter, non-empty word sequence yields one shingle."""
    words = word_hashes(texts)
    counts = words.lengths
    padded_starts = words.offsets[:-1] + width * np.arange(len(counts))
    padded = np.zeros(len(words.values) + width * (len(counts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, counts)] = words.values

    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(counts - width + 1, counts > 0)
    return Ragged.of_lengths(hashes[concat_ranges(padded_starts, counts)], counts)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, deduplicated shingle hashes of each text."""
    shingle_hashes = shingles(texts, width)
    for row_index in range(len(texts)):
        shingle_hashes.row(row_index).sort()
    distinct_mask = run_start_mask(shingle_hashes.values)
    distinct_mask[shingle_hashes.offsets[:-1][shingle_hashes.lengths > 0]] = True
    return shingle_hashes.where(distinct_mask)


def minhash(
    hashes: np.ndarray, starts: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute 32-bit MinHash signatures for the non-empty sets that begin at `starts` in `hashes`.

    Returns a matrix with one row per permutation and one column per set. The hashes are already random, so
    multiplying them by an odd number serves as a random permutation.
    """
    values = hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((num_permutations, len(starts)), np.uint32)
    for multiplier, row in zip(
        mix64(np.arange(num_permutations, dtype=np.uint64)).astype(np.uint32) | 1,
        signatures,
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    return signatures


def to_minhash_keys(
    permutation_indices: np.ndarray, min_hashes: np.ndarray
) -> np.ndarray:
    """Pack permutation indices and MinHash values into 64-bit keys that are equal only if both parts match."""
    return permutation_indices.astype(np.uint64) << np.uint64(32) | min_hashes
