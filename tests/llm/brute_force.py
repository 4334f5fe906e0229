"""Brute-force reference implementations of the operators in plain Python, for small inputs."""

import os
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import build_shingle_set, words

BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]+)", 16),
]


def near_duplicate_groups(rows: list[tuple]) -> Counter:
    shingle_sets = [(doc_id, build_shingle_set(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left_set
            and 100 * len(left_set & right_set) >= 75 * len(left_set | right_set)
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def remove_repeated_spans(rows: list[tuple], window: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        spans = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            tuple((span[0], span[-1] + 1) for span in spans),
            deduplicated,
        )
    return Counter(results[row] for row in rows)


def leaks(text: str | None, items: list[tuple]) -> frozenset:
    doc_shingles = {width: build_shingle_set(text, width) for width in range(1, 6)}
    item_shingles = [
        (item_id, build_shingle_set(item), min(len(words(item)), 5))
        for item_id, item in items
        if words(item)
    ]
    overlaps = (
        (item_id, len(shingles & doc_shingles[width]) / len(shingles))
        for item_id, shingles, width in item_shingles
    )
    return frozenset(
        (item_id, overlap) for item_id, overlap in overlaps if overlap >= 0.5
    )


def compute_base_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 50 or 2 * num_repeated > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def find_base_spans(text: str | None) -> tuple:
    spans = [
        (match.start(1), pattern_index, kind, match.end(1))
        for pattern_index, (kind, pattern, min_length) in enumerate(BASE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def compute_alignments(texts: list[str | None]) -> list[tuple]:
    """Return `n_a, n_b, n_groups, n_links, n_best, count_sum, groups` per text, by pairing the tokens at each byte."""
    byte_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    byte_tokenizer.encode_special_tokens = True
    piece_tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )

    def decode_piece(token_id: int) -> bytes:
        piece = piece_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if piece_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> tuple[list, list]:
        if (
            not text
            or b"".join(map(decode_piece, piece_tokenizer.encode(text)))
            != f" {text}".encode()
        ):
            return [], []
        a_ids = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        b_ids = piece_tokenizer.encode(text)
        a_index_by_byte = [
            index
            for index, token_id in enumerate(a_ids)
            for _ in byte_tokenizer.id_to_token(token_id)
        ]
        b_index_by_byte = [
            index
            for index, token_id in enumerate(b_ids)
            for _ in decode_piece(token_id)
        ]
        overlaps = list(
            dict.fromkeys(zip(a_index_by_byte, b_index_by_byte, strict=True))
        )
        groups = []
        for (i, j), (prev_i, prev_j) in zip(overlaps, [(-1, -1), *overlaps]):
            groups += [([], [])] * (i != prev_i and j != prev_j)
            groups[-1][0].extend([a_ids[i]] * (i != prev_i))
            groups[-1][1].extend([b_ids[j]] * (j != prev_j))
        return groups, [(a_ids[i], b_ids[j]) for i, j in overlaps]

    results = list(map(align_text, texts))
    counts = Counter(pair for _, links in results for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for groups, links in results
    ]
