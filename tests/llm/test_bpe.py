import os
import random
import string
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tastemesh.llm import bpe
from tests.llm.corpus import generate_text, create_texts_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file) -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(vocabulary_file)


@pytest.fixture(scope="module")
def library(vocabulary_file) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file))


def test_encode_matches_reference_tokenizer_and_round_trips(spark, vocabulary, library):
    rng = random.Random(8)
    characters = " \n\t\r\x0b\x1c\x85\xa0\u3000\0'''stmdrevlS1²٣.!é日😀\u0301"
    fragments = [*characters, "  ", "'ll", "'re", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(6000)]
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts += [
        "".join(f" a{chr(code)}'s1{chr(code)}" for code in code_points[start::400])
        for start in range(0, 400, 3)
    ]
    texts += [
        None,
        "",
        "a" * 5001,
        "=" * 999,
        " " * 300,
        "".join(rng.choices("etaoin", k=20_000)),
        generate_text(rng, 400_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "twice"), (0, "twice")]

    actual = (
        bpe.decode(bpe.encode(create_texts_df(spark, rows), vocabulary), vocabulary)
        .toArrow()
        .to_pylist()
    )
    encodings = library.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = Counter(
        (doc_id, tuple(encoding.ids), text or "")
        for (doc_id, text), encoding in zip(rows, encodings)
    )
    missing = expected - Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["text"]) for row in actual
    )
    assert [text[:40] for _, _, text in missing] == []
    assert len(actual) == len(rows)


def test_long_texts_without_spaces_match_reference_tokenizer(
    spark, vocabulary, library
):
    rng = random.Random(10)
    alphabets = [
        string.ascii_lowercase,
        string.digits,
        string.punctuation,
        [*map(chr, range(0x4E00, 0x9FA0))],
    ]
    texts = ["".join(rng.choices(alphabet, k=200_000)) for alphabet in alphabets]
    actual = (
        bpe.encode(create_texts_df(spark, list(enumerate(texts))), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [
        ids == encoding.ids
        for ids, encoding in zip(actual["token_ids"].to_pylist(), expected)
    ] == [True] * len(texts)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = random.Random(9)
    id_lists = [
        rng.choices([*range(300), 50256, 50257, 99999], k=rng.randint(0, 9))
        for _ in range(2000)
    ]
    encoded_df = create_df(
        spark,
        [*enumerate(id_lists), (-2, None), (-1, [None, 64, -5])],
        "doc_id long, token_ids array<int>",
    )
    expected = [
        (doc_id, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(id_lists)
    ]
    decoded_df = bpe.decode(with_conflicting_columns(encoded_df, "text"), vocabulary)
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (-2, ""),
        (-1, "a"),
        *expected,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, vocabulary, rows):
    encoded_df = bpe.encode(create_texts_df(spark, rows), vocabulary)
    assert collect_sorted_rows(bpe.decode(encoded_df, vocabulary)) == [
        (1, [], "")
    ] * len(rows)


def test_rejects_non_byte_level_vocabulary(vocabulary_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(vocabulary_file.with_name("word_bpe_49k.json"))
