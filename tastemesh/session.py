"""SparkSession setup, the shared scratch directory and checkpointing helpers that truncate lineage."""

import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cached_property, partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tastemesh.settings import (
    BYTES_PER_PARTITION,
    INITIAL_PARTITIONS,
    SHUFFLE_PARTITIONS,
)
from tastemesh.sources.filesystem import StoragePath

OBSERVATION_WAIT_SECONDS = 20

# Records the value set by `tune_shuffle_partitions`, to distinguish it from a user-configured value.
_TUNED_PARTITIONS_KEY = "spark.tastemesh.fittedPartitions"

# Cleanup stack that deletes materialized tables when their step ends. If unset, cleanup is left to Spark's cleaner.
_table_owner: ContextVar[ExitStack | None] = ContextVar("table_owner", default=None)
# Separate cleanup stack for tables cached by `locked_cached_property`, which later steps may need.
_cache_owner: ContextVar[ExitStack | None] = ContextVar("cache_owner", default=None)

_SQL_OPTIONS = {
    # Rows take many times their compressed size in a task's sorts and hash tables, and joins multiply them further.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # Split skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most joins here fan out, so even a small shuffle should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Runtime filters rely on size estimates, which are far too high for checkpoints, so they only add jobs.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Reused DataFrames are materialized, so their shuffle files can be deleted as soon as the write finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to a Python worker is copied several times outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # Parquet skips pages by value for IN lists up to this size. Longer lists are pushed down only as a min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": "128",
    # Streaming state holds every id seen so far, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # JSON objects may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "tastemesh",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured SparkSession. Under `spark-submit`, leave `master` unset."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(options or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default SQL options to a session without overriding any that are already set."""
    options = dict(_SQL_OPTIONS)
    if _is_local(spark):
        options["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in options.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(df: DataFrame, size_bytes: int) -> None:
    """Scale the session's initial shuffle partition count with the on-disk size of its main input.

    Adaptive execution coalesces small partitions but does not split those of an aggregation, so with a fixed count,
    memory per task would grow with the input. A user-configured initial partition count is preserved.
    """
    conf = df.sparkSession.conf
    num_partitions = size_bytes // BYTES_PER_PARTITION.of(df)
    if conf.get(INITIAL_PARTITIONS.key, None) != conf.get(_TUNED_PARTITIONS_KEY, None):
        return
    for key in (INITIAL_PARTITIONS.key, _TUNED_PARTITIONS_KEY):
        if num_partitions > SHUFFLE_PARTITIONS.of(df):
            conf.set(key, num_partitions)
        else:
            conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tastemesh-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, where it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    # Renaming assigns new expression IDs to the columns. Otherwise Spark can fail to plan a union that reuses a checkpoint.
    checkpointed_df = frame.toDF(
        *(f"stored_{name}" for name in frame.columns)
    ).checkpoint()
    if owner := _table_owner.get():
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        owner.callback(StoragePath(frame.sparkSession, checkpoint_path).delete)
    return checkpointed_df.toDF(*frame.columns)


def materialize_result(
    step: Callable[[], DataFrame], keep: Callable[[DataFrame], Any] = materialize
) -> Any:
    """Run `step`, persist its result with `keep`, then delete the intermediate tables that the step materialized."""
    with ExitStack() as owner:
        with _table_owner_scope(owner):
            result = step()
        return keep(result)


@contextmanager
def interim_tables() -> Iterator[None]:
    """Delete all tables materialized inside the block on exit. Write any results before the block ends.

    This includes tables cached by `locked_cached_property`, so any dataset the block reads must be created inside it.
    """
    with ExitStack() as owner, _table_owner_scope(owner):
        owner.callback(_cache_owner.reset, _cache_owner.set(owner))
        yield


def materialize_in_loop(frame: DataFrame, dictionary: bool = False) -> DataFrame:
    """Materialize `frame` as Parquet, which gives the planner accurate size statistics and allows scan pruning.

    A checkpoint inherits the size estimate of its plan. Joins multiply estimates, so in a loop the estimate's
    number of digits would double with every iteration, until planning takes longer than execution.
    """
    return _round_trip_parquet(frame, _new_table_path(frame.sparkSession), dictionary)


def materialize_partitioned(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize `frame` as Parquet partitioned by `partition_cols`, so that filters on them prune partitions."""
    return _round_trip_parquet(
        frame, _new_table_path(frame.sparkSession), True, *partition_cols
    )


class LoopCheckpointer:
    """Materializes a DataFrame on each iteration of a loop, keeping only the latest version on disk."""

    def __init__(self) -> None:
        self._folder: StoragePath | None = None

    def __call__(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame`, then delete the directory written by the previous call."""
        path = new_scratch_path(frame.sparkSession, "table")
        materialized_df = _round_trip_parquet(frame, path, dictionary=False)
        if self._folder is not None:
            self._folder.delete()
        self._folder = StoragePath(frame.sparkSession, path)
        return materialized_df


def materialize_with_metrics(
    frame: DataFrame,
    *metrics: Column,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple:
    """Return the materialized DataFrame, followed by the values of the aggregate `metrics`.

    The metrics are observed during the write and delivered as a listener event. A busy cluster may drop events, in
    which case the metrics are computed from the materialized table instead.
    """
    observation = Observation()
    materialized_df = keep(
        frame.observe(
            observation,
            *(metric.alias(f"figure_{n}") for n, metric in enumerate(metrics)),
        )
    )
    return materialized_df, *(
        observation.get.values()
        if _wait_for_observation(observation)
        else materialized_df.agg(*metrics).first()
    )


class locked_cached_property(cached_property):
    """A thread-safe `cached_property`: concurrent callers wait for the first result instead of recomputing it.

    Any tables it materializes outlive the step that first accesses the property.
    """

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(
            f"_{self.attrname}_lock", threading.Lock()
        ), _table_owner_scope(_cache_owner.get()):
            return super().__get__(instance, owner)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    bound_actions = [partial(copy_context().run, action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        # Each call copies the caller's job properties. Threads sharing one copy would overwrite each other's values.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in bound_actions
        ]
        return [future.result() for future in futures]


def now_ms() -> int:
    """Return the current time in epoch milliseconds, as stored in `last_updated` columns."""
    return time.time_ns() // 1_000_000


@contextmanager
def _table_owner_scope(owner: ExitStack | None) -> Iterator[None]:
    token = _table_owner.set(owner)
    try:
        yield
    finally:
        _table_owner.reset(token)


def _new_table_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "table")
    if owner := _table_owner.get():
        owner.callback(StoragePath(spark, path).delete)
    return path


def _round_trip_parquet(
    frame: DataFrame, path: str, dictionary: bool, *partition_cols: str
) -> DataFrame:
    frame.write.option("parquet.enable.dictionary", dictionary).partitionBy(
        *partition_cols
    ).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _wait_for_observation(observation: Observation) -> bool:
    """Return whether the observed metrics arrive before the timeout.

    Polls the JVM method, which returns after a short wait, because Python's `Observation.get` can block indefinitely.
    """
    deadline = time.monotonic() + OBSERVATION_WAIT_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.getRowOrEmpty().isDefined():
            return True
    return False


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
