"""Count 64-bit keys, such as words or byte n-grams, across a corpus, and sum their lookup values per document."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.arrays import Ragged, run_start_mask, split_batches
from tastemesh.llm.frames import map_batches, stored

# Extracts the int64 keys of each text in a batch.
KeyFunction = Callable[[pa.Array], Ragged]

_MAX_BUFFERED_KEYS = 1_500_000


class KeyLookupTable(NamedTuple):
    """A table of `key, uses` and numeric value columns, with one row per key `keys_of` extracts from the documents."""

    keys_of: KeyFunction
    table: DataFrame

    @property
    def value_names(self) -> list[str]:
        return [name for name in self.table.columns if name not in ("key", "uses")]


def count_keys(documents: DataFrame, keys_of: KeyFunction) -> DataFrame:
    """Count each `key` in `text, held_out` rows, both overall (`uses`) and excluding held-out rows (`trained`)."""
    texts = documents.select("text", "held_out")
    counts = map_batches(
        texts,
        partial(_count_partition_keys, keys_of=keys_of),
        "key long, uses long, trained long",
    )
    return stored(
        counts.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
        )
    )


def sum_per_document(
    documents: DataFrame, lookups: list[KeyLookupTable], max_broadcast_keys: int
) -> DataFrame:
    """Replace `text` with the sums of each lookup table's values over the keys in that text.

    Up to `max_broadcast_keys` of each table's most frequent keys are broadcast and looked up map-side. The remaining
    keys go through a join, which is then free of hot keys. The sums do not depend on how the keys are split.
    """
    sc = documents.sparkSession.sparkContext
    hot_tables = (
        select_most_frequent(lookup.table, max_broadcast_keys).drop("uses").toArrow()
        for lookup in lookups
    )
    frequent = [
        (lookup.keys_of, sc.broadcast(hot_table))
        for lookup, hot_table in zip(lookups, hot_tables)
    ]
    fields = [documents.drop("text").schema.toDDL()]
    for i, lookup in enumerate(lookups):
        fields += [
            f"rare_{i} array<long>",
            *(f"{name} double" for name in lookup.value_names),
        ]
    partial_sums = map_batches(
        documents,
        partial(_sum_frequent_key_values, frequent=frequent),
        ", ".join(fields),
    )
    partial_sums = stored(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    for _, broadcast in frequent:
        broadcast.destroy()

    result = partial_sums
    for i, lookup in enumerate(lookups):
        rare_values = partial_sums.select(
            "row", F.explode(f"rare_{i}").alias("key")
        ).join(lookup.table, "key")
        sums = F.struct(*(F.sum(name).alias(name) for name in lookup.value_names))
        rare_sums = rare_values.groupBy("row").agg(sums.alias("rest"))
        totals = {
            name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0))
            for name in lookup.value_names
        }
        result = (
            result.join(rare_sums, "row", "left")
            .withColumns(totals)
            .drop("rest", f"rare_{i}")
        )
    return result.drop("row")


def select_most_frequent(df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `uses`.

    The cutoff comes from a log-scale histogram of at most 256 bins, which avoids sorting the table.
    """
    log_bin = F.floor(4 * F.log2("uses"))
    histogram = sorted(df.groupBy(log_bin).count().collect(), reverse=True)
    running_totals = accumulate(row_count for _, row_count in histogram)
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    return df.where(log_bin > cutoff_bin)


def _count_partition_keys(
    batches: Iterator[pa.RecordBatch], keys_of: KeyFunction
) -> Iterator[pa.RecordBatch]:
    """Count a partition's keys in bounded memory, flushing partial counts when there are too many distinct keys."""
    buffer: list[pa.RecordBatch] = []
    for batch in split_batches(batches, "text"):
        batch_keys = keys_of(batch["text"])
        held_out = np.repeat(np.asarray(batch["held_out"]), batch_keys.lengths)
        for is_train, values in (
            (1, batch_keys.values[~held_out]),
            (0, batch_keys.values[held_out]),
        ):
            keys, counts = np.unique(values, return_counts=True)
            buffer.append(
                pa.record_batch(
                    {"key": keys, "uses": counts, "trained": is_train * counts}
                )
            )
        if sum(map(len, buffer)) > _MAX_BUFFERED_KEYS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_KEYS // 2:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    def concat_column(name: str) -> np.ndarray:
        return np.concatenate([batch[name].to_numpy() for batch in partial_counts])

    keys = concat_column("key")
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    sums = {
        name: np.add.reduceat(concat_column(name)[order], starts)
        for name in ("uses", "trained")
    }
    return pa.record_batch({"key": keys[order[starts]]} | sums)


def _sum_frequent_key_values(
    batches: Iterator[pa.RecordBatch], frequent: list[tuple[KeyFunction, Broadcast]]
) -> Iterator[pa.RecordBatch]:
    lookups = []
    for keys_of, broadcast in frequent:
        table = broadcast.value
        # Missing keys get index -1, so append a zero for them to resolve to.
        values = {
            name: np.append(table[name].to_numpy(), 0.0)
            for name in table.column_names
            if name != "key"
        }
        lookups.append((keys_of, pd.Index(table["key"].to_numpy()), values))

    for batch in split_batches(batches, "text"):
        result = batch.drop_columns("text")
        for i, (keys_of, index, values) in enumerate(lookups):
            keys = keys_of(batch["text"])
            positions = index.get_indexer(keys.values)
            result = result.append_column(
                f"rare_{i}", keys.where(positions < 0).to_lists()
            )
            for name, column in values.items():
                result = result.append_column(
                    name,
                    pa.array(Ragged(column[positions], keys.offsets).sums(np.float64)),
                )
        yield result
