"""Helpers for building small DataFrames and comparing results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats to nine decimal places."""
    actual = _strip_time_zones(actual)
    expected = _strip_time_zones(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert_tables_equal(actual_df.select(expected.column_names).toArrow(), expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(f"{v + 0.0:.9f}" if isinstance(v, float) else v for v in row)
        for row in _to_tuples(table)
    )


def _strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows `read` and `shuffled` by jobs started in the block. The counter is populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    totals = Counter()
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            totals.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def measure_max_shuffle_write(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the largest shuffle write of any single task, in bytes."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_lists = [
        jvm_sc.statusStore().taskList(stage_id, 0, 10_000) for stage_id in stage_ids
    ]
    task_metrics = [
        tasks.apply(n).taskMetrics()
        for tasks in task_lists
        for n in range(tasks.size())
    ]
    return max(
        metrics.get().shuffleWriteMetrics().bytesWritten()
        for metrics in task_metrics
        if metrics.isDefined()
    )
