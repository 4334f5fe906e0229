"""Small synthetic corpora, and reference implementations of word splitting and shingling."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally or return.
CONFLICTING_COLUMN_NAMES = [
    "row_key",
    "row",
    "bytes",
    "group",
    "root",
    "key",
    "start",
    "count",
    "kept",
    "slot",
    "words",
    "rank",
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "tor",
    "é",
    "ran",
    "vi",
    "po",
    "zu",
    "li",
    "ß",
    "gro",
]


def generate_text(rng: random.Random, length: int) -> str:
    """Generate `length` random words, with occasional capitalization, periods and line breaks."""
    raw_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )
    cased_words = (
        word.capitalize() if rng.random() < 0.08 else word for word in raw_words
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [90, 7, 3])[0] for word in cased_words
    ).strip()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return [word.translate(_LOWER_CASE) for word in words(text)]


def build_shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    tokens = split_lowercase_words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def create_texts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id, text` rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in (*CONFLICTING_COLUMN_NAMES, *extra_cols)}
    )
