import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tastemesh.llm import sentence_pieces
from tastemesh.llm.piece_model import PieceModel
from tests.llm.corpus import generate_text, create_texts_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.from_file(model_file)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.mark.parametrize("head_rows", [0, 300, 1_000_000])
def test_encode_and_decode_match_sentencepiece(spark, model, library, head_rows):
    rng = random.Random(11)
    fragments = [
        *" \n\t\r\0\xa0▁▁aaeth.,=-1²é日😀\U0010ffff́�",
        "  ",
        " the",
        "ing",
        "<s>",
        "</s>",
        "<0x41>",
        "<unk>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)]
    texts += [
        library.decode(rng.choices(range(259, 32_000), k=40)) for _ in range(1000)
    ]
    texts += [char * length + "x" for char in " =a" for length in range(1, 150)]
    texts += [
        None,
        "",
        " " * 100_001,
        "".join(rng.choices("etaoin", k=50_000)),
        generate_text(rng, 200_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "nor here"),
        (0, "twice over"),
        (0, "twice over"),
    ]

    documents = with_conflicting_columns(
        create_texts_df(spark, rows), "content", "chunk", "layout", "token_ids"
    )
    encoded = sentence_pieces.encode(
        documents, model, add_end=True, head_rows=head_rows
    )
    actual = sentence_pieces.decode(encoded, model).toArrow().to_pylist()
    expected_ids = library.encode([text or "" for _, text in rows], add_eos=True)
    expected = Counter(
        (doc_id, tuple(tokens), library.decode(tokens))
        for (doc_id, _), tokens in zip(rows, expected_ids)
    )
    missing = expected - Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["text"]) for row in actual
    )
    assert [text[:40] for _, _, text in missing] == []
    assert len(actual) == len(rows)


def test_chunk_table_has_one_row_per_distinct_chunk(spark, model, library):
    documents = create_texts_df(
        spark, [(1, "the cat  sat"), (2, "the▁cat"), (3, None), (4, "the")]
    ).repartition(4)
    text_by_chunk = {" the": "the", " cat": "cat", "  sat": " sat"}
    expected = [
        (chunk, count, library.encode(text_by_chunk[chunk]))
        for chunk, count in zip(text_by_chunk, (3, 2, 1))
    ]
    assert collect_sorted_rows(
        sentence_pieces.build_chunk_table(documents, model)
    ) == sorted(expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(12)
    common_ids = [0, 1, 2, 28705, *(3 + byte for byte in " é😀".encode())]
    id_sequences = [
        rng.choices([*range(400), *common_ids * 40], k=rng.randint(0, 9))
        for _ in range(5000)
    ]
    invalid_rows = [(-2, None), (-1, [None, 264, -5, 32_000])]
    encoded = create_df(
        spark,
        [*enumerate(id_sequences), *invalid_rows],
        "doc_id long, token_ids array<int>",
    )
    decoded = sentence_pieces.decode(with_conflicting_columns(encoded, "text"), model)
    assert collect_sorted_rows(decoded, "doc_id", "text") == [
        (-2, ""),
        (-1, "a"),
        *enumerate(map(library.decode, id_sequences)),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, model, rows):
    encoded = sentence_pieces.encode(
        create_texts_df(spark, rows), model, add_begin=True
    )
    assert collect_sorted_rows(sentence_pieces.decode(encoded, model)) == [
        (1, [1], "")
    ] * len(rows)


def test_encodes_invalid_utf8_as_replacement_character(spark, model, library):
    # The text intentionally contains an invalid UTF-8 byte.
    documents = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert collect_sorted_rows(sentence_pieces.encode(documents, model)) == [
        (0, library.encode("a�b"))
    ]


def test_rejects_non_bpe_models(model_file, tmp_path):
    # Append a synthetic trainer spec that sets the model type to WORD.
    (tmp_path / "word.model").write_bytes(model_file.read_bytes() + b"\x12\x02\x18\x03")
    with pytest.raises(ValueError, match="only BPE"):
        PieceModel.from_file(tmp_path / "word.model")
