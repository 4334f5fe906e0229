"""Tests for SentencePiece model options, using synthetic variants built by editing the public model file."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tastemesh.llm import sentence_pieces
from tastemesh.llm.piece_model import PieceModel
from tests.llm.corpus import create_texts_df
from tests.support import create_df, collect_sorted_rows

RESERVED_TOKENS = ["<turn>", "<turn>>", "n>the", "▁the▁cat", "\n\n", "日本語です"]


def user_defined(model: bytes) -> bytes:
    entries = [
        b"\x0a" + bytes([len(token)]) + token + b"\x18\x04"
        for token in map(str.encode, RESERVED_TOKENS)
    ]
    return model + b"".join(b"\x0a" + bytes([len(entry)]) + entry for entry in entries)


def no_byte_pieces(model: bytes) -> bytes:
    with_control_pieces = re.sub(rb"(?s)(<0x..>\x15....\x18)\x06", b"\\1\x03", model)
    return with_control_pieces + b"\x12\x03\x98\x02\x00"


def no_prefix(model: bytes) -> bytes:
    return model + b"\x1a\x02\x18\x00"


def squeezing(model: bytes) -> bytes:
    return model + b"\x1a\x02\x20\x01"


def folding(model: bytes) -> bytes:
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", add_dummy_prefix=True, escape_whitespaces=True
    )
    return model + normalizer.serialized_model_proto()


COMBINED_MODEL_EDITS = [user_defined, no_byte_pieces, folding, squeezing]
MODEL_VARIANTS = [
    *([edit] for edit in (*COMBINED_MODEL_EDITS, no_prefix)),
    [no_prefix, squeezing, user_defined],
    COMBINED_MODEL_EDITS,
]


def edited(edits: list, output_dir: Path) -> tuple[PieceModel, SentencePieceProcessor]:
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    for edit in edits:
        model = edit(model)
    (output_dir / "edited.model").write_bytes(model)
    return PieceModel.from_file(output_dir / "edited.model"), SentencePieceProcessor(
        model_proto=model
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(21)
    fragments = [*"  \n\t\0\x01\xa0\u200b\u3000\u0301▁aeT<>²ﬁＡ日\U0010ffff\U000e0041"]
    fragments += [" the", " cat", "the", "<s>", *RESERVED_TOKENS]
    short_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    return [
        *short_texts,
        None,
        "",
        "<tu",
        "rn>",
        "".join(rng.choices(fragments, k=30_000)),
    ]


@pytest.mark.parametrize(
    "edits", MODEL_VARIANTS, ids=lambda edits: "+".join(edit.__name__ for edit in edits)
)
def test_encode_and_decode_match_sentencepiece(spark, tmp_path, texts, edits):
    (model, library), rng = edited(edits, tmp_path), random.Random(22)
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        [text or "" for text in texts]
    )

    common_ids = [
        0,
        1,
        2,
        *library.piece_to_id(
            ["▁", "▁", "▁", "▁▁", "▁a", "a", "<0x20>", *RESERVED_TOKENS]
        ),
    ]
    id_sequences = [rng.choices(common_ids, k=rng.randint(0, 6)) for _ in range(1500)]
    decoded = sentence_pieces.decode(
        create_df(spark, enumerate(id_sequences), "doc_id long, token_ids array<int>"),
        model,
    )
    assert collect_sorted_rows(decoded, "doc_id", "text") == list(
        enumerate(map(library.decode, id_sequences))
    )


def test_merges_consecutive_unknown_tokens_across_chunk_table_head_and_gaps(
    spark, tmp_path, texts
):
    model, library = edited(COMBINED_MODEL_EDITS, tmp_path)
    encoded = sentence_pieces.encode(
        create_texts_df(spark, list(enumerate(texts))),
        model,
        add_begin=True,
        head_rows=12,
    )
    assert collect_sorted_rows(encoded) == list(
        enumerate(library.encode([text or "" for text in texts], add_bos=True))
    )
