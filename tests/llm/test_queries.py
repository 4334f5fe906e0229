"""Test the predefined queries on the sample tables against the reference implementations used for the operators."""

import math
import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tastemesh.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import split_lowercase_words
from tests.support import fetch_sql_rows

JOBS = [
    queries.near_duplicates,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.repeated_span_report,
    queries.secret_report,
    queries.benchmark_leaks,
    queries.shard_assignments,
    queries.token_digests,
    queries.piece_digests,
    queries.tokenizer_agreement,
]


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(
        fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    )


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, texts):
    """Run jobs concurrently in separate sessions and yield a getter for their rows, asserting one row per document."""

    def run_job(job) -> list:
        rows = sorted(job(spark.newSession(), sample_dir).collect())
        assert [row.doc_id for row in rows] == list(texts)
        return rows

    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(run_job, job) for job in JOBS}
        yield lambda job: futures[job].result()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_near_duplicates(result_of, texts):
    actual = Counter(map(tuple, result_of(queries.near_duplicates)))
    assert actual == brute_force.near_duplicate_groups(list(texts.items()))


def test_quality_verdicts_match_labels(result_of, texts, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    for row in result_of(queries.quality_verdicts):
        assert row[1:7] == brute_force.compute_base_statistics(texts[row.doc_id])
        assert row.doc_id not in labels or row.kept == (
            labels[row.doc_id] == 1 and not row.base_failed
        )


def test_unigram_baseline(result_of, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    tokens = {
        doc_id: [*split_lowercase_words(text), None] for doc_id, text in texts.items()
    }
    train_counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = train_counts.total()
    for row in result_of(queries.language_model_scores):
        token_counts = [train_counts[token] for token in tokens[row.doc_id]]
        expected = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(train_counts) + 1)))
            for count in token_counts
        )
        assert row[1:5] == (
            held_out[row.doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row.base_score == pytest.approx(expected, rel=1e-12)


def test_repeated_spans(result_of, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.remove_repeated_spans(
            list(texts.items()), 100
        )
    ]
    assert result_of(queries.repeated_span_report) == expected


def test_secret_report(result_of, texts):
    for row in result_of(queries.secret_report):
        spans = brute_force.find_base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest(",".join(serialized_spans)),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_benchmark_leaks(result_of, texts, sample_dir):
    items = fetch_sql_rows(sample_dir, "SELECT item_id, text FROM benchmark")
    for row in result_of(queries.benchmark_leaks):
        leaks = sorted(brute_force.leaks(texts[row.doc_id], items))
        assert (row.contaminated, row.items) == (
            bool(leaks),
            ",".join(str(item_id) for item_id, _ in leaks),
        )


def test_shard_assignments(result_of, texts):
    assignments = result_of(queries.shard_assignments)
    assert [row[1:3] for row in assignments] == [
        (len(t.encode()) + 16, zlib.crc32(t.encode())) for t in texts.values()
    ]
    row_counts = Counter(row.shard for row in assignments)
    assert sorted(row_counts) == list(range(40))
    assert {(row.shard, row.slot) for row in assignments} == {
        (shard, n) for shard in row_counts for n in range(row_counts[shard])
    }
    # Check load balance: removing any virtual slot must leave its shard with no more bytes than the smallest shard.
    slot_bytes = Counter()
    for row in assignments:
        slot_bytes[row.shard, row.virtual_slot] += row.size
    shard_bytes = {
        shard: sum(row.size for row in assignments if row.shard == shard)
        for shard in row_counts
    }
    assert all(
        shard_bytes[shard] - size <= min(shard_bytes.values())
        for (shard, _), size in slot_bytes.items()
    )


def test_token_digests(result_of, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    for row in result_of(queries.token_digests):
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row[1:] == (
            len(ids),
            digest(",".join(map(str, ids))),
            digest(texts[row.doc_id]),
        )


def test_piece_digests(result_of, texts):
    tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE))
    )
    for row in result_of(queries.piece_digests):
        ids = tokenizer.encode(texts[row.doc_id], add_eos=True)
        assert row[1:] == (
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )


def test_tokenizer_agreement(result_of, texts):
    expected = [
        (*metrics, groups and digest(groups))
        for *metrics, groups in brute_force.compute_alignments([*texts.values()])
    ]
    assert [row[1:] for row in result_of(queries.tokenizer_agreement)] == expected
