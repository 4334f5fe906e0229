"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret masking and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory with the `documents` and `benchmark` tables.
Every stage except the last preserves its input columns, regardless of their names. Texts are never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm import bpe
from tastemesh.llm.decontamination import drop_contaminated
from tastemesh.llm.frames import temporary_tables
from tastemesh.llm.near_duplicates import drop_near_duplicates
from tastemesh.llm.quality import drop_low_quality
from tastemesh.llm.queries import load_default_vocabulary
from tastemesh.llm.secrets import redact_secrets
from tastemesh.session import LoopCheckpointer, configure
from tastemesh.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows get the same result.
    """
    configure(spark)
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, from each cluster of exact and near duplicates.

    Texts without words and rows with a null id never count as duplicates. If rows share an id, the last text is kept.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item.

    Each row is checked on its own text, so null and empty texts are kept, and ids may be null or duplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets except widely copied example values, and recompute `n_chars`. No documents are dropped.

    Null texts stay null, and a null source counts as its own owner. Duplicate rows count once and get the same result.
    """
    configure(spark)
    masked = redact_secrets(docs, owner="source", repository="doc_id")
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id, token_ids, n_tokens` for every row, including duplicates. Null or empty texts have no tokens."""
    return bpe.encode(docs, load_default_vocabulary()).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result as Parquet in the shared directory.

    After each checkpoint is written, the stage's temporary tables and the previous checkpoint are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = LoopCheckpointer()
    for _, stage in STAGES:
        with temporary_tables():
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
