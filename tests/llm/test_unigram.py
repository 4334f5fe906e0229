"""Unigram model tests, using synthetic models built from the public model's pieces and random scores."""

import random
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.llm import sentence_pieces
from tastemesh.llm.arrays import Ragged
from tastemesh.llm.unigram import INSIDE, UNCOVERED, Lattice
from tests.llm.corpus import generate_text, create_texts_df
from tests.llm.test_piece_model_kinds import (
    RESERVED_TOKENS,
    edited,
    folding,
    no_byte_pieces,
    squeezing,
    user_defined,
)
from tests.support import collect_sorted_rows


def make_unigram_edit(
    score_fn: Callable[[random.Random], float],
) -> Callable[[bytes], bytes]:
    def edit(model: bytes) -> bytes:
        rng = random.Random(31)
        rescored = bytearray(model)
        end = 0
        # Each piece is protobuf field 1 with a one-byte length. A normal piece holds only its text, then its score.
        while model[end] == 0x0A:
            field_length = model[end + 1]
            text_length = model[end + 3]
            end += 2 + field_length
            if field_length == text_length + 7:
                struct.pack_into("<f", rescored, end - 4, score_fn(rng))
        return bytes(rescored) + b"\x12\x02\x18\x01"

    return edit


# Sums of integer scores have no rounding error and often tie.
WHOLE = make_unigram_edit(lambda rng: -rng.randint(2, 9))
FRACTIONAL = make_unigram_edit(lambda rng: -rng.uniform(2, 14))


def generate_edge_case_texts(rng: random.Random) -> list[str]:
    parts = [
        *"  \n\t\0\xa0▁aaeth=-<>²ﬁ日本😀\U0010ffff",
        " the",
        " cat",
        "ing",
        "<s>",
        "<0x41>",
        *RESERVED_TOKENS,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    return (
        texts
        + [char * length for char in " =a" for length in range(60)]
        + [generate_text(rng, 30) for _ in range(200)]
    )


def test_best_path_matches_brute_force_segmentation():
    rng = random.Random(32)
    vocab = sorted(
        {"".join(rng.choices("ab😀", k=rng.randint(2, 4))) for _ in range(25)}
        | {"a", "b"}
    )
    ids = {piece: piece_id for piece_id, piece in enumerate(vocab)}
    scores = [-rng.randint(1, 4) for _ in vocab]

    def iter_segmentations(text: str) -> Iterator[list[str]]:
        if not text:
            yield []
        for end in range(1, len(text) + 1):
            if end == 1 or text[:end] in ids:
                yield from (
                    [text[:end], *rest] for rest in iter_segmentations(text[end:])
                )

    def ranking_key(pieces: list[str]) -> tuple:
        return sum(
            scores[ids[piece]] if piece in ids else -6 for piece in pieces
        ), list(map(len, reversed(pieces)))

    texts = ["".join(rng.choices("aabb😀x", k=rng.randint(0, 9))) for _ in range(1500)]
    chunks = Ragged.of_lengths(
        np.array(list(map(ord, "".join(texts)))), np.array(list(map(len, texts)))
    )
    best_pieces = [
        piece
        for text in texts
        for piece in max(iter_segmentations(text), key=ranking_key)
    ]
    expected = [
        label
        for piece in best_pieces
        for label in (ids.get(piece, UNCOVERED), *[INSIDE] * (len(piece) - 1))
    ]
    assert (
        Lattice.of_pieces(ids, np.array(scores, float), -6).best_pieces(chunks).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "edits", [[], [no_byte_pieces], [no_byte_pieces, folding, squeezing]], ids=len
)
def test_token_ids_match_reference_with_integer_scores(tmp_path, edits):
    model, reference = edited([WHOLE, *edits], tmp_path)
    texts = generate_edge_case_texts(random.Random(33))
    assert model.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    assert model.encode(pa.array([None, ""])).to_pylist() == [[], []]


def test_fractional_scores_match_reference_except_for_tie_breaking(tmp_path):
    model, reference = edited([FRACTIONAL, user_defined], tmp_path)
    texts = generate_edge_case_texts(random.Random(34))
    actual = model.encode(pa.array(texts)).to_pylist()
    expected = reference.encode(texts)
    assert reference.decode(actual) == reference.decode(expected)
    assert list(map(sorted, actual)) == list(map(sorted, expected))
    assert (
        sum(
            actual_ids != expected_ids
            for actual_ids, expected_ids in zip(actual, expected)
        )
        < len(texts) / 30
    )


def test_documents_round_trip_through_chunk_table(spark, tmp_path):
    (model, reference), rng = edited([WHOLE], tmp_path), random.Random(35)
    texts = [
        *generate_edge_case_texts(rng),
        None,
        " " * 50_001,
        "".join(rng.choices("etaoin", k=50_000)),
    ]
    encoded_df = sentence_pieces.encode(
        create_texts_df(spark, list(enumerate(texts))),
        model,
        add_end=True,
        head_rows=50,
    )
    ids = reference.encode([text or "" for text in texts], add_eos=True)
    assert collect_sorted_rows(sentence_pieces.decode(encoded_df, model)) == list(
        zip(range(len(ids)), ids, reference.decode(ids))
    )
