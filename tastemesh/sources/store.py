"""A versioned set of Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, so every change is written to a new directory, and a small numbered manifest lists
the directories of each version. Writing the manifest is the only step visible to readers: a job that fails before it
leaves the previous version intact. This module never deletes files. It assumes a single writer; a concurrent writer
fails at `publish`.
"""

import copy
import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemesh.operators.joins import (
    allows_broadcast,
    fits_broadcast,
    with_match_flag,
    split_by_bloom_filter,
    union_all,
)
from tastemesh.settings import (
    MAX_LOOKUP_IDS,
    IN_FILTER_PUSHDOWN_THRESHOLD,
    SHUFFLE_PARTITIONS,
)
from tastemesh.sources.filesystem import StoragePath

# Above this directory count, a table's changes are merged; if they also exceed this ratio of its base, it is rewritten.
_MAX_FOLDERS = 8
_REWRITE_RATIO = 0.25

# Approximate ratio of the in-memory size of a patch's keys to the patch's size on disk.
_KEY_EXPANSION = 4

# Parquet stores min/max statistics per page, so a sorted-file lookup reads one small row group's index and one page.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 * 1024 * 1024)}
# Small pages compress poorly, so tables that would have too many pages use larger ones, up to a limit.
_SHORTEST_PAGE = 64
_LONGEST_PAGE = 1024
_MANY_PAGES = 2048

# IDs are random digits. Unlike the default codec, zstd halves their size, but its per-page overhead slows small pages.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class _TableManifest:
    """A table's layout: data in `parts`, plus `patches` applied in order, each replacing all rows for its keys.

    If the table is clustered, its files are sorted by `clustered_by` and `then_by`, and its first part is partitioned
    by `bucket`, the hash of `clustered_by` modulo `buckets`.
    """

    columns: str
    parts: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    clustered_by: str | None = None
    buckets: int = 0
    then_by: str | None = None
    page_rows: int = _SHORTEST_PAGE

    def writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter:
        if self.clustered_by is None:
            return df.write.options(**_COMPRESSION_OPTIONS)
        sort_cols = filter(None, (*partition_cols, self.clustered_by, self.then_by))
        options = _SMALL_ROW_GROUP_OPTIONS | {
            "parquet.page.row.count.limit": str(self.page_rows)
        }
        if self.page_rows > _SHORTEST_PAGE:
            options |= _COMPRESSION_OPTIONS
        return (
            df.sortWithinPartitions(*sort_cols)
            .write.options(**options)
            .partitionBy(*partition_cols)
        )


class Store:
    """The latest version under `root` at the time of opening, plus the changes made through this instance.

    `notes` holds small JSON metadata values, such as a stream's progress, that are published along with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        manifest_path = StoragePath(spark, f"{self.root}/_versions/*.json").last_match()
        manifest = (
            json.loads(StoragePath(spark, manifest_path).read_text())
            if manifest_path
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: _TableManifest(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def was_written(self, name: str) -> bool:
        """Return whether the table has been written to; False if it is missing or was only created empty."""
        return name in self._tables and bool(self._tables[name].parts)

    def snapshot(self) -> "Store":
        """Return a copy that is unaffected by later changes to this instance."""
        store_copy = copy.copy(self)
        store_copy._tables, store_copy.notes = dict(self._tables), dict(self.notes)
        return store_copy

    def is_clustered(self, name: str) -> bool:
        return name in self._tables and self._tables[name].clustered_by is not None

    def read(
        self, name: str, near: DataFrame | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read a table. If `near` has its clustering column, rows with values not found in `near` may be skipped.

        `within` does the same for the secondary sort column. Both are pushed down as filters to prune the scan.
        """
        table = self._files(name)
        if table.clustered_by is None:
            predicate = F.lit(True)
            df = self._scan(table.columns, table.parts)
        else:
            predicate, bucket_filter = _build_pushdown_filters(
                near, table.clustered_by, table.buckets
            )
            predicate &= _build_pushdown_filters(within, table.then_by)[0]
            base_df = (
                self._scan(f"{table.columns}, bucket int", table.parts[:1])
                .where(bucket_filter)
                .drop("bucket")
            )
            df = base_df.union(self._scan(table.columns, table.parts[1:])).where(
                predicate
            )
        if not table.patches:
            return df
        unpatched_df = self._unpatched(table, df, predicate)
        patched_df = self._merged_patches(table).where(predicate & ~F.col("_removed"))
        return unpatched_df.select(df.columns).union(patched_df.select(df.columns))

    def folder(self, name: str) -> str:
        """Return the path of an export's current files."""
        return f"{self.root}/{self._files(name).parts[0]}"

    def folders(self, name: str) -> list[str]:
        """Return a table's directories, relative to the root. Any change to the table changes this list."""
        table = self._files(name)
        return [*table.parts, *table.patches]

    def clear(self) -> None:
        """Remove all tables and notes from the next version."""
        self._tables, self.notes = {}, {}

    def drop(self, *names: str) -> None:
        """Drop these tables from the next version, if they exist."""
        for name in names:
            self._tables.pop(name, None)

    def create_empty(self, name: str, schema: str) -> None:
        self._tables[name] = _TableManifest(schema)

    def replace(self, name: str, df: DataFrame) -> None:
        table = _TableManifest(_to_nullable_ddl(df))
        self._tables[name] = replace(
            table, parts=[self._write(name, table.writer(df).parquet)]
        )

    def replace_clustered(
        self,
        name: str,
        df: DataFrame,
        column: str,
        num_buckets: int | None = None,
        then_by: str | None = None,
        row_count: int = 0,
    ) -> None:
        """Overwrite a table, hash-partitioned by `column` and sorted. Upsert keys must include the sort columns.

        `num_buckets` defaults to the number of shuffle partitions. Large buckets are split into several files. If
        `row_count` is given, a large table uses larger pages, which compress much better.
        """
        page_rows = min(max(row_count // _MANY_PAGES, _SHORTEST_PAGE), _LONGEST_PAGE)
        table = _TableManifest(
            _to_nullable_ddl(df),
            [],
            [],
            [],
            column,
            num_buckets or SHUFFLE_PARTITIONS.of(df),
            then_by,
            page_rows,
        )
        bucketed_df = df.withColumn("bucket", _hash_bucket(column, table.buckets)).hint(
            "rebalance", "bucket"
        )
        self._tables[name] = replace(
            table,
            parts=[self._write(name, table.writer(bucketed_df, "bucket").parquet)],
        )

    def export(
        self, name: str, write_fn: Callable[[str], None], suffix: str = ""
    ) -> None:
        """Replace a directory of files in any format; `write_fn` receives the new path, which ends in `suffix`."""
        self._tables[name] = _TableManifest("", [self._write(name, write_fn, suffix)])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table if needed. Their keys must never have been in the table before."""
        table = self._tables.get(name) or _TableManifest(_to_nullable_ddl(df))
        part = self._write(
            name, table.writer(_conform_to_schema(df, table.columns)).parquet
        )
        self._tables[name] = replace(table, parts=[*table.parts, part])
        self._tidy(name)

    def upsert(
        self,
        name: str,
        key_cols: list[str],
        df: DataFrame,
        removed: DataFrame | None = None,
    ) -> None:
        """Replace all rows for the keys in `df` and delete the other keys in `removed`. Only the delta is written."""
        table = self._tables.get(name) or _TableManifest(_to_nullable_ddl(df))
        df = _conform_to_schema(df, table.columns)
        if not table.parts:
            self.replace(name, df)
            return
        patch_df = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            patch_df = union_all(
                patch_df, removed.select(*key_cols, F.lit(True).alias("_removed"))
            )
        patch_dir = self._write(name, table.writer(patch_df).parquet)
        self._tables[name] = replace(
            table, patches=[*table.patches, patch_dir], key=key_cols
        )
        self._tidy(name)

    def compact(self, name: str) -> None:
        """Rewrite a table as a single directory of evenly sized files, preserving any clustering."""
        table = self._files(name)
        if table.clustered_by is None:
            self.replace(name, self.read(name).hint("rebalance"))
        else:
            self.replace_clustered(
                name, self.read(name), table.clustered_by, table.buckets, table.then_by
            )

    def publish(self) -> None:
        """Atomically commit all changes as the next version."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"version": self.version + 1, "tables": tables, "notes": self.notes}
        StoragePath(
            self.spark, f"{self.root}/_versions/{self.version + 1:012d}.json"
        ).create(json.dumps(manifest))
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List directories left by older versions and failed jobs, for the owner to delete once no longer in use."""
        used_dirs = tuple(
            f"/{directory}" for name in self._tables for directory in self.folders(name)
        )
        return [
            path
            for path in StoragePath(self.spark, f"{self.root}/*/v*-*").matches()
            if not path.endswith(used_dirs)
        ]

    def _files(self, name: str) -> _TableManifest:
        if name not in self._tables:
            raise LookupError(f"{self.root} has no table {name!r}")
        return self._tables[name]

    def _tidy(self, name: str) -> None:
        table = self._tables[name]
        base_dir, *appended_dirs = table.parts
        if len(table.parts) + len(table.patches) <= _MAX_FOLDERS:
            return
        if sum(
            map(self._size, appended_dirs + table.patches)
        ) > _REWRITE_RATIO * self._size(base_dir):
            self.compact(name)
        elif len(appended_dirs) > len(table.patches):
            merged_dir = self._write(
                name,
                table.writer(
                    self._scan(table.columns, appended_dirs).hint("rebalance")
                ).parquet,
            )
            self._tables[name] = replace(table, parts=[base_dir, merged_dir])
        else:
            merged_dir = self._write(
                name,
                table.writer(self._merged_patches(table).hint("rebalance")).parquet,
            )
            self._tables[name] = replace(table, patches=[merged_dir])

    def _unpatched(
        self, table: _TableManifest, df: DataFrame, predicate: Column
    ) -> DataFrame:
        """Return the rows whose key is not in any patch. Avoids shuffling the table when the patches are small."""
        keys_df = (
            self._scan(table.columns, table.patches).where(predicate).select(table.key)
        )
        patch_bytes = sum(map(self._size, table.patches))
        if fits_broadcast(keys_df, patch_bytes * _KEY_EXPANSION):
            return df.join(F.broadcast(keys_df), table.key, "left_anti")
        if not allows_broadcast(keys_df) or patch_bytes > _REWRITE_RATIO * self._size(
            table.parts[0]
        ):
            return df.join(keys_df, table.key, "left_anti")
        candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
        return unmatched_df.union(
            with_match_flag(candidates_df, keys_df, "_patched")
            .where("NOT _patched")
            .select(df.columns)
        )

    def _merged_patches(self, table: _TableManifest) -> DataFrame:
        """Return each patched key's rows from the latest patch that contains it."""
        patch_dfs = [
            self._scan(f"{table.columns}, _removed boolean", [patch_dir])
            for patch_dir in table.patches
        ]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        combined_df = union_all(
            *(
                df.withColumn("_patch", F.lit(index))
                for index, df in enumerate(patch_dfs)
            )
        )
        latest_df = combined_df.groupBy(*table.key).agg(F.max("_patch").alias("_patch"))
        return combined_df.join(latest_df, latest_df.columns, "left_semi").drop(
            "_patch"
        )

    def _size(self, directory: str) -> int:
        return StoragePath(self.spark, f"{self.root}/{directory}").size()

    def _write(
        self, name: str, write_fn: Callable[[str], None], suffix: str = ""
    ) -> str:
        directory = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}{suffix}"
        write_fn(f"{self.root}/{directory}")
        return directory

    def _scan(self, schema: str, directories: list[str]) -> DataFrame:
        if not directories:
            return _conform_to_schema(self.spark.range(0).limit(0).select(), schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{directory}" for directory in directories)
        )


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int").alias("bucket")


def _build_pushdown_filters(
    ids_df: DataFrame | None, column: str | None, num_buckets: int = 1
) -> tuple[Column, Column]:
    """Build filters on `column` and `bucket` that match all the IDs. Only a bounded number of values is collected."""
    if ids_df is None or column not in ids_df.columns:
        return F.lit(True), F.lit(True)
    bucketed_df = ids_df.select(column, _hash_bucket(column, num_buckets)).dropna()
    max_ids = MAX_LOOKUP_IDS.of(ids_df)
    collected = bucketed_df.limit(max_ids + 1).toArrow()
    if len(collected) > max_ids:
        return F.lit(True), F.col("bucket").isin(
            bucketed_df.agg(F.collect_set("bucket")).first()[0]
        )
    values = sorted(set(collected[column].to_pylist()))
    chunk_size = max(IN_FILTER_PUSHDOWN_THRESHOLD.of(ids_df), 1)
    predicates = [
        F.col(column).isin(values[start : start + chunk_size])
        for start in range(0, len(values), chunk_size)
    ]
    return _balanced_or(predicates or [F.lit(False)]), F.col("bucket").isin(
        set(collected["bucket"].to_pylist())
    )


def _balanced_or(predicates: list[Column]) -> Column:
    """Combine predicates into a balanced OR tree, since a deep one would overflow the planner's stack."""
    mid = len(predicates) // 2
    return (
        _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )


def _to_nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.to(StructType.fromDDL(schema))
