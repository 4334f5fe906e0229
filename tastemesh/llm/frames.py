"""DataFrame helpers shared by the text operators."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemesh.llm.arrays import BatchFunction, releasing_memory
from tastemesh.operators.joins import lookup_table
from tastemesh.session import new_scratch_path
from tastemesh.sources.filesystem import StoragePath

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    if stack := _cleanup_stack.get():
        stack.callback(StoragePath(spark, path).delete)
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Write out any dependent results before exiting."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, then release the worker's unused memory."""
    return df.mapInArrow(partial(releasing_memory, func), schema)


def id_column() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_column() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def colocate_by_key(df: DataFrame, keys: list[str], *sort_cols: str) -> DataFrame:
    """Repartition by `keys` and sort within partitions, so a task can process many small groups per batch."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols)


def row_key(documents: DataFrame, *extra_cols: str) -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated.

    Rows with the same id, text and `extra_cols` share a key.
    """
    content_hash = F.xxhash64(*(documents[name] for name in ("text", *extra_cols)))
    return F.struct(
        documents["doc_id"].cast("long").alias("doc_id"), content_hash.alias("content")
    )


def join_row_annotations(documents: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join `annotations`, which must be unique on `row_key`, replacing any columns with the same name."""
    annotations = lookup_table(annotations)
    base_df = documents.drop(
        *(name for name in annotations.columns if name != "row_key")
    )
    return base_df.join(
        annotations, row_key(base_df) == annotations["row_key"], "left"
    ).drop(annotations["row_key"])


def drop_rejected_rows(
    documents: DataFrame, rejected: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the documents whose `row_key` is not in `rejected`."""
    rejected_keys = lookup_table(rejected.select("row_key").distinct())
    return documents.join(
        rejected_keys,
        row_key(documents, *extra_cols) == rejected_keys["row_key"],
        "left_anti",
    )
