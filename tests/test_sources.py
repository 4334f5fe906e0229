"""Test readers and writers against files on disk. All file contents, including malformed ones, are synthetic."""

import csv
import gzip
import random
from pathlib import Path

import pytest

from tastemesh import Store, configure
from tastemesh.plans.export import export_ratings
from tastemesh.sources.files import (
    assign_global_sequence,
    scan_lines,
    repartition_evenly,
)
from tests import village
from tests.support import create_df, collect_sorted_rows

RATING_COLUMNS = ["business_id", "user_id", "rating", "timestamp_ms"]


def test_lines_are_numbered_across_splits_and_compressed_files(spark, tmp_path):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    lines = [f"line {number}" for number in range(400)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:7]))
    (tmp_path / "b c.txt").write_text("\n".join(lines[7:300]))
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines[300:]).encode())
    )
    numbered_df = assign_global_sequence(
        repartition_evenly(scan_lines(session, str(tmp_path)))
    )
    assert collect_sorted_rows(numbered_df, "seq", "line") == list(
        enumerate(lines, start=1)
    )


def test_ratings_export_preserves_order_and_replaces_previous_export(spark, tmp_path):
    export_ratings(Store(spark, str(tmp_path)), village.rows(spark))
    rows = [
        (9, " b ", "007", 5.0, 1),
        (2, None, "", None, None),
        (5, "b", 'a,"b"', 0.00001, -1),
    ]
    schema = (
        "seq long, business_id string, user_id string, rating double, timestamp_ms long"
    )
    export_ratings(Store(spark, str(tmp_path)), create_df(spark, rows, schema))

    export_dir = Path(Store(spark, str(tmp_path)).folder("ratings_csv"))
    lines_per_file = [
        file.read_text().splitlines() for file in sorted(export_dir.glob("*.csv"))
    ]
    assert {lines[0] for lines in lines_per_file} == {"business,user,rating,timestamp"}
    assert [line for lines in lines_per_file for line in lines[1:]] == [
        ",,,",
        'b,"a,""b""",0.00001,-1',
        " b ,007,5,1",
    ]
