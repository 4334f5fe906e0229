"""File scans that preserve input order, which determines the row kept during deduplication.

Each row gets `file_name` and `seq`, its 1-based position across all files sorted by name. Gzip files are read directly.
They are not splittable, so each is read by a single task, but the rows are repartitioned before parsing.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.operators.ranking import renumber_consecutively
from tastemesh.session import materialize_in_loop

# RFC 4180 CSV: quotes are escaped by doubling, whitespace is preserved, and null is an empty field.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

_MAX_FILES_IN_ERROR = 10
_REPARTITION_CHUNK_ROWS = 256
_NON_SPLITTABLE_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)

Paths = str | list[str]


class RefusedInput(ValueError):
    """Raised when input fails validation and cannot be loaded."""


def with_split_columns(df: DataFrame) -> DataFrame:
    """Add `file_name` and `split_start` to a batch or streaming file scan."""
    return df.withColumns(
        {
            "file_name": F.col("_metadata.file_path"),
            "split_start": F.col("_metadata.file_block_start"),
        }
    )


def to_escaped_path(file_name: str) -> str:
    """Convert a `file_name` URL to a path with glob characters escaped, so that readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file_name))


def with_split_positions(df: DataFrame) -> DataFrame:
    """Add a `seq` column that is consecutive within each split, for `assign_global_sequence` to renumber."""
    return df.withColumn("seq", F.monotonically_increasing_id())


def scan_lines(
    spark: SparkSession, path: Paths, line_end: str | None = None
) -> DataFrame:
    """Read the text files at `path` into one row per `line`, with its split and its position within the split."""
    return with_split_positions(
        with_split_columns(spark.read.text(path, lineSep=line_end)).withColumnRenamed(
            "value", "line"
        )
    )


@contextmanager
def numbered_lines(
    spark: SparkSession, path: Paths, line_end: str | None = None
) -> Iterator[DataFrame]:
    """Yield lines numbered across all files, cached so that multiple passes read the files only once.

    Unlike a second scan, the cache keeps the same splits when executors are added or removed, and lost partitions
    are recomputed.
    """
    lines = scan_lines(spark, path, line_end).persist(StorageLevel.DISK_ONLY)
    try:
        yield renumber_consecutively(lines, ["file_name", "split_start"], "seq")
    finally:
        lines.unpersist()


def is_splittable(spark: SparkSession, path: Paths) -> bool:
    """Return whether every file at `path` can be split across multiple tasks."""
    return not any(
        name.lower().endswith(_NON_SPLITTABLE_EXTENSIONS)
        for name in spark.read.text(path).inputFiles()
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition by chunks of `seq` to distribute rows evenly, regardless of the number of input files."""
    return df.repartition(F.expr(f"seq div {_REPARTITION_CHUNK_ROWS}"))


def assign_global_sequence(df: DataFrame) -> DataFrame:
    """Materialize the rows and renumber `seq` across all files. This is the only copy made while reading."""
    materialized_df = materialize_in_loop(df, dictionary=True)
    return renumber_consecutively(
        materialized_df, ["file_name", "split_start"], "seq"
    ).drop("split_start")


def validate_file_report(report: DataFrame, is_valid_col: str) -> None:
    """Raise RefusedInput, listing the first few files, if `is_valid_col` is false for any file in the report."""
    invalid_files = (
        report.where(~F.col(is_valid_col))
        .orderBy("file_name")
        .take(_MAX_FILES_IN_ERROR)
    )
    if invalid_files:
        raise RefusedInput(f"refused files: {[row.asDict() for row in invalid_files]}")
