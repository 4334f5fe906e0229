"""Predefined jobs with the signature `(spark, data_dir) -> DataFrame` that read a directory of raw Parquet tables.

Each job that can be expressed in plain SQL is accompanied by a reference query in DuckDB's dialect. The query
specifies the job's semantics without the scalability optimizations, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = ["files", "exploration", "loading", "similarity", "recommendations"]


def find_query(name: str) -> Query:
    """Look up a job by name across this package's query modules."""
    for module_name in _QUERY_MODULES:
        job = getattr(import_module(f"{__name__}.{module_name}"), name, None)
        if inspect.isfunction(job) and "data_dir" in inspect.signature(job).parameters:
            return job
    raise LookupError(f"no job is named {name!r}")
