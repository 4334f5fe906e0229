"""Byte-level BPE encoding and decoding, with the same results as the `tokenizers` library.

Each task pre-tokenizes a batch of texts into words and stores the symbols of all distinct words in one flat array.
Each iteration finds and merges the lowest-ranked pair of every word at once, looking up ranks by binary search over
the sorted pair keys of the merge table. Words with no merges left are removed from the array.

A word needs one iteration per merge rank it uses, so words are also split between any two bytes that are never
adjacent in a token. No merge can cross such a boundary, so text without spaces breaks into short chunks that produce
the same tokens.
"""

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tastemesh.llm.arrays import Ragged, run_start_mask, split_batches
from tastemesh.llm.frames import id_column, map_batches

_BATCH_BYTES = 1024 * 1024
_BATCH_TOKENS = 256 * 1024
_NO_MERGE = np.iinfo(np.int32).max

_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
# English contraction suffixes that byte-level tokenizers split off together with their apostrophe.
_CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary stored as arrays. `pair_keys` is sorted and `merged_ids` is indexed by rank."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: Ragged
    added_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Only the driver needs the file; truncation and padding are ignored."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        token_to_id = spec["model"]["vocab"]
        added_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        alphabet = _byte_alphabet()
        id_to_bytes = {token_id: content for content, token_id in added_ids.items()}
        id_to_bytes |= {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in token_to_id.items()
            if token_id not in id_to_bytes
        }

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        # The last key is a sentinel that matches no pair and keeps every binary search in bounds.
        keys = np.array(
            [
                *(
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in pairs
                ),
                np.iinfo(np.int64).max,
            ]
        )
        return cls(
            byte_ids=np.array(
                [token_to_id[char] for char in sorted(alphabet, key=alphabet.get)],
                np.int32,
            ),
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged_ids=np.array(
                [token_to_id[left + right] for left, right in pairs], np.int32
            ),
            token_bytes=Ragged.of_bytes(
                pa.array(
                    [
                        id_to_bytes.get(token_id)
                        for token_id in range(max(id_to_bytes) + 1)
                    ]
                )
            ),
            added_ids=added_ids,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, looking up each distinct pair only once."""
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        ).take(pairs.indices)

    def joined_bytes(self) -> np.ndarray:
        """Return a mask of the byte pairs that occur in any token, indexed by their `_byte_pairs` code."""
        within_token = np.ones(len(self.token_bytes.values) + 1, bool)
        within_token[self.token_bytes.offsets] = False
        pair_mask = np.zeros(256 * 256, bool)
        pair_mask[_byte_pairs(self.token_bytes.values)[within_token[1:-1]]] = True
        return pair_mask


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into `doc_id, token_ids`, without a shuffle.

    No special tokens are added, but any that appear literally in a text are mapped to their ids. Null or empty text
    produces no tokens, and invalid UTF-8 is treated as U+FFFD. Document ids are passed through, so they may be null
    or duplicated.
    """
    texts = documents.select(id_column(), F.make_valid_utf8("text").alias("text"))
    return map_batches(
        texts,
        partial(_encode_batches, vocabulary=vocabulary),
        "doc_id long, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `text` column, replacing any existing one.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    input_df = encoded_df.drop("text")
    schema = input_df.withColumn("text", F.lit(None).cast("string")).schema
    return map_batches(
        input_df, partial(_decode_batches, vocabulary=vocabulary), schema
    )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only byte-level BPE without normalization, word marks or dropout is supported"
        )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Printable bytes other than space are literal; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit code."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class _PreTokenizer:
    """Splits texts into runs of letters, numbers, whitespace or other characters; a space attaches to the next run.

    Which characters count as letters or numbers depends on the Unicode version, so each character is classified by
    the `tokenizers` library on first occurrence and the result is cached.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        longest_first = sorted(vocabulary.added_ids, key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self.never_joined = ~vocabulary.joined_bytes()

    def word_borders(self, texts: Ragged) -> np.ndarray:
        """Return the start offset of each word or independent chunk of a word, plus the end offset of the last one."""
        data = texts.values
        added_spans = [
            (offset + match.start(), offset + match.end())
            for row, offset in enumerate(texts.offsets[:-1])
            for match in self.added.finditer(texts.row(row).data)
        ]
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[texts.offsets] = hard_boundaries[
            np.array(added_spans, np.int64)
        ] = True

        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(
            str(data.data, "utf-8").encode("utf-32-le"), np.uint32
        )
        boundaries = np.zeros_like(hard_boundaries)
        boundaries[1:-1] = self.never_joined[_byte_pairs(data)]
        boundaries[
            char_offsets[self._starts(code_points, hard_boundaries[char_offsets])]
        ] = True
        for start, end in added_spans:
            boundaries[start + 1 : end] = False
        return np.flatnonzero(boundaries)

    def _starts(
        self, code_points: np.ndarray, hard_boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a word. Words never cross a hard boundary."""
        classes = self._classify(code_points)
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~hard_boundaries[1:-1]
        )
        starts = np.append(run_start_mask(classes), True) | hard_boundaries
        starts[:-2] |= is_last_space
        starts[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[code_points[matches + offset] == letter]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        return starts

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _SPACE: "\t"}
        for code_point in np.unique(
            code_points[self.classes.take(code_points) == _UNSEEN]
        ):
            matches = (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self.classes[code_point] = next(matches, _OTHER)
        return self.classes.take(code_points)


def merge_words(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Apply BPE merges to non-empty words and return their token ids. A merged symbol keeps its first byte's position."""
    symbols = vocabulary.byte_ids[words.values]
    positions = np.arange(len(symbols))
    lengths = words.lengths
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    tokens = np.full(len(symbols), -1, np.int32)
    while len(symbols):
        ends = np.cumsum(lengths)
        ranks[ends - 1] = _NO_MERGE
        min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
        is_active = min_ranks != _NO_MERGE
        tokens[positions[~is_active]] = symbols[~is_active]

        pairs = _select_non_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[pairs] = vocabulary.merged_ids[ranks[pairs]]
        is_active[pairs + 1] = False
        ranks[pairs] = ranks[pairs - 1] = -1
        lengths = np.add.reduceat(is_active, ends - lengths, dtype=np.int64)
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        positions = positions[active]
        ranks = ranks[active]
        lengths = lengths[lengths > 0]

        stale = np.flatnonzero(ranks[:-1] < 0)
        ranks[stale] = vocabulary.ranks(symbols[stale], symbols[stale + 1])
    return Ragged(tokens, words.offsets).where(tokens >= 0)


def _select_non_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions, as in "aaaa"."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
    )
    return pairs[(pairs - run_starts) % 2 == 0]


class Encoder:
    """Encodes a batch of texts into token ids within a single task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._splitter = _PreTokenizer(vocabulary)
        self._added = pa.array(list(vocabulary.added_ids), pa.binary())
        self._added_ids = pa.array(
            [[token_id] for token_id in vocabulary.added_ids.values()],
            pa.list_(pa.int32()),
        )

    def __call__(self, column: pa.Array) -> pa.ListArray:
        texts = Ragged.of_bytes(column)
        num_added = len(self._added)
        boundaries = self._splitter.word_borders(texts)
        # Prepend the added tokens so that they get the lowest dictionary indices.
        words = pa.concat_arrays(
            [self._added, Ragged(texts.values, boundaries).to_binary()]
        ).dictionary_encode()
        merged = merge_words(
            Ragged.of_bytes(words.dictionary[num_added:]), self._vocabulary
        )
        tokens = pa.concat_arrays([self._added_ids, merged.to_lists()]).take(
            words.indices[num_added:]
        )
        return pa.ListArray.from_arrays(
            tokens.offsets.take(np.searchsorted(boundaries, texts.offsets)),
            tokens.values,
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": encoder(batch["text"])}
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    id_to_bytes = vocabulary.token_bytes.to_binary()
    for batch in split_batches(batches, "token_ids", _BATCH_TOKENS):
        id_lists = batch["token_ids"]
        ids = Ragged.of_lengths(
            id_lists.flatten().fill_null(-1).to_numpy(),
            id_lists.value_lengths().fill_null(0).to_numpy(),
        )
        is_unknown = (ids.values < 0) | (ids.values >= len(id_to_bytes))
        token_bytes = Ragged.of_bytes(
            id_to_bytes.take(pa.array(ids.values, mask=is_unknown))
        )
        texts = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        decoded = [
            str(texts.row(index).data, "utf-8", "replace")
            for index in range(len(batch))
        ]
        yield batch.append_column("text", pa.array(decoded, pa.string()))
