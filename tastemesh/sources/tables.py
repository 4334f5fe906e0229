"""Batch and streaming readers for raw inputs stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tastemesh.session import configure, tune_shuffle_partitions
from tastemesh.sources.files import with_split_columns
from tastemesh.sources.filesystem import StoragePath


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_main_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a job's main table with `read_table` and tune the number of shuffle partitions to its size."""
    df = read_table(spark, data_dir, name)
    paths = StoragePath(spark, f"{data_dir}/{name}.parquet").matches()
    tune_shuffle_partitions(df, sum(StoragePath(spark, path).size() for path in paths))
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a stream."""
    return stream_folder(spark, _to_glob_pattern(f"{data_dir}/{name}.parquet"), schema)


def stream_folder(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, oldest first."""
    return _stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_file_names(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `file_name` of one file, or of files arriving in a directory, oldest first. Contents are not read."""
    reader = _stream_reader(spark, files_per_batch).format("binaryFile")
    file_reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return with_split_columns(file_reader.load(_to_glob_pattern(path))).select(
        "file_name"
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = configure(spark).readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _to_glob_pattern(path: str) -> str:
    """Wrap the last path component in braces, since a streaming source accepts a single file only as a glob pattern."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"
