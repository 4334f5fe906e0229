"""Predefined jobs with the signature `(spark, data_dir) -> DataFrame`, each applying one operator to a whole table.

They return counts and digests instead of full texts so that two runs can be compared row by row.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm import alignment, bpe, chat, sentence_pieces
from tastemesh.llm.decontamination import flag_contaminated
from tastemesh.llm.frames import text_column
from tastemesh.llm.hard_negatives import mine_hard_negatives
from tastemesh.llm.near_duplicates import find_near_duplicate_groups
from tastemesh.llm.piece_model import PieceModel
from tastemesh.llm.quality import assess_quality
from tastemesh.llm.repeated_spans import remove_repeated_spans
from tastemesh.llm.scoring import score_documents
from tastemesh.llm.secrets import DETECTORS, find_secrets
from tastemesh.llm.sharding import assign_shards, record_size
from tastemesh.session import new_scratch_path
from tastemesh.sources.tables import read_table

NUM_SHARDS = 40
VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return PieceModel.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the turns and the loss-contributing text back out of the result, and hash both."""
    pieces_df = chat.format_conversations(turns)
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct(chat.piece_order(), "segments"))
    )
    conversations_df = pieces_df.groupBy("conv_id", "valid", "accepted_turns").agg(
        F.flatten(sorted_pieces["segments"]).alias("segments")
    )
    parsed_df = conversations_df.withColumn(
        "text", F.array_join("segments.text", "")
    ).withColumns(
        {
            "turns": chat.parse_turns(F.col("text")),
            "learned": chat.extract_loss_text(F.col("segments")),
        }
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
        "accepted_turns",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with both models. About 10% of documents, selected by id hash, are held out of training."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_table(spark, data_dir, "documents"), is_holdout)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document, using `source` as the owner and `doc_id` as the repository."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    base_kinds = [detector.kind for detector in DETECTORS if not detector.tentative]
    return find_secrets(
        read_table(spark, data_dir, "documents"), owner="source", repository="doc_id"
    ).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_secrets("verdict", name)).cast("long").alias(f"n_{name}")
            for name in ("live", "shared", "example")
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the item count, the maximum containment and the item ids."""
    flagged_df = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards balanced by byte size. `slot` is its position within the shard."""
    metric_columns = {"size": record_size(), "text_crc32": F.crc32(text_column())}
    documents = read_table(spark, data_dir, "documents").withColumns(metric_columns)
    return assign_shards(
        documents, NUM_SHARDS, new_scratch_path(spark, "slot-map")
    ).select(
        "doc_id",
        *metric_columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE, and hash its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the peer-group outlier check."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = assess_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates at least 100 bytes of earlier text, and hash the remaining bytes."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece with an EOS id, and hash its token ids and decoded text."""
    model = load_default_piece_model()
    encoded_df = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), model, add_end=True
    )
    return sentence_pieces.decode(encoded_df, model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, hash the groups, and score links by frequency."""
    tokenizers = alignment.Side.byte_level(
        load_default_vocabulary()
    ), alignment.Side.pieces(load_default_piece_model())
    aligned_df = alignment.align(
        read_table(spark, data_dir, "documents"), *tokenizers, spelled=True
    )
    count_columns = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    counts_df = aligned_df.withColumns(
        {name: F.size(column).cast("long") for name, column in count_columns.items()}
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored_df = alignment.score_links(
        counts_df.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored_df.select(
        "doc_id", *count_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def hard_negative_triples(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives from all rows, using every 50th vector as an anchor."""
    return mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % 50 == 0)
