"""Tests for imports with many partitions or tables, and for the Parquet writer that stages their files."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift import storage, workspace
from lakeshift.frames import create_local_dataframe
from lakeshift.lake.lakehouse import Lake
from lakeshift.plans.import_tables import import_tables
from lakeshift.session import session_settings
from lakeshift.sources import parquet_groups
from tests.helpers import assert_rows_equal
from tests.logged_tables import add, metadata

LOG_LINES_SCHEMA = "lake_id bigint, table_name string, commit_version bigint, line_no int, action_json string"
FILE_SCHEMA = "lake_id bigint, table_name string, file_path string"


def import_rows(logs: dict[str, list[dict]], df: DataFrame, root: Path) -> DataFrame:
    """Import single-commit tables from lake 1, deriving the storage listing from the file paths in `df`."""
    lines = [
        (1, name, 0, index, json.dumps(action))
        for name, log in logs.items()
        for index, action in enumerate(log)
    ]
    listing_df = df.select(
        "lake_id",
        F.concat_ws("/", F.lit("Tables"), "table_name", "file_path").alias("item_path"),
        F.lit(False).alias("is_directory"),
        F.lit(10).alias("size_bytes"),
    )
    return import_tables(
        create_local_dataframe(df.sparkSession, lines, LOG_LINES_SCHEMA),
        listing_df,
        df,
        str(root),
    )


@pytest.fixture
def staged_folders(monkeypatch) -> list[str]:
    """Record the staging folders that the driver has to delete individually during cleanup."""
    folders, original_discard = [], workspace.discard

    def record_and_discard(folder: str) -> None:
        folders.extend(
            entry.path
            for entry in storage.list_children(folder, recursive=True)
            if not entry.is_file
        )
        original_discard(folder)

    monkeypatch.setattr(workspace, "discard", record_and_discard)
    return folders


def test_import_does_not_create_staging_folder_per_partition(
    spark, frame, tmp_path, staged_folders
):
    days = range(64)
    table_metadata = metadata(("v", "long"), ("Day", "integer"), partitions=["Day"])
    log = [table_metadata, *(add(str(day), values={"Day": str(day)}) for day in days)]
    import_rows(
        {"t": log},
        frame(f"{FILE_SCHEMA}, v long", [(1, "t", str(day), -day) for day in days]),
        tmp_path,
    )
    assert_rows_equal(
        Lake(spark, tmp_path / "1").table("t").read(), [(-day, day) for day in days]
    )
    assert 0 < len(staged_folders) <= len(days) / 4


def test_import_preserves_column_names_types_and_values(spark, frame, tmp_path):
    columns = """`a.b c` string, key binary, row decimal(9,2), wide decimal(38,9), tiny tinyint, real float,
        day date, instant timestamp, clock timestamp_ntz, items array<struct<x int>>, pairs map<string, double>"""
    ts = datetime(2024, 3, 10, 2, 30, 0, 123456)
    values = (
        "é ",
        b"\0\xff",
        Decimal("-1.50"),
        Decimal("1e20"),
        -128,
        0.5,
        date(1500, 1, 1),
        ts,
        ts,
    )
    rows = [(*values, [(1,), None], {"k": None}), (None,) * 11]
    df = frame(f"{FILE_SCHEMA}, {columns}", [(1, "t", "a", *row) for row in rows])
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        import_rows({"t": [metadata(), add("a")]}, df, tmp_path)
    target_df = Lake(spark, tmp_path / "1").table("t").read()
    source_df = df.drop("lake_id", "table_name", "file_path")
    assert target_df.dtypes == source_df.dtypes
    assert_rows_equal(target_df, source_df)


def test_large_group_is_split_across_tasks_and_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet_groups, "_ROW_GROUP_BYTES", 1000)
    df = spark.range(0, 8000, 1, 4).withColumn(
        "k", F.expr("IF(id % 100 < 3, string(id % 100), 'large')")
    )
    spark_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, spark_conf):
        files = parquet_groups.write_groups(df, "k", f"file://{tmp_path}").collect()
    parquet_files = [
        (key, pq.ParquetFile(uri.removeprefix("file://"))) for key, uri in files
    ]
    assert_rows_equal(
        df,
        [
            (row_id, key)
            for key, file in parquet_files
            for row_id in file.read()["id"].to_pylist()
        ],
    )
    row_group_counts = [
        file.num_row_groups for key, file in parquet_files if key == "large"
    ]
    assert len(row_group_counts) > 1 and min(row_group_counts) > 1


def test_write_groups_rejects_input_with_only_key_column(frame, tmp_path):
    with pytest.raises(ValueError, match="no column"):
        parquet_groups.write_groups(
            frame("k string", [("a",)]), "k", f"file://{tmp_path}"
        )


def test_import_does_not_create_staging_folder_per_table(
    spark, frame, tmp_path, staged_folders
):
    row_counts = {f"t{index}": 1 + index % 3 for index in range(64)}
    df = frame(
        f"{FILE_SCHEMA}, v long",
        [(1, name, "a", 0) for name, n in row_counts.items() for _ in range(n)],
    )
    report = import_rows(
        dict.fromkeys(row_counts, [metadata(("v", "long")), add("a")]), df, tmp_path
    )
    assert_rows_equal(report.select("table_name", "num_rows"), row_counts.items())
    assert 0 < len(staged_folders) <= len(row_counts) / 4


def test_import_ignores_orphan_files_from_retried_write_task(
    spark, frame, tmp_path, monkeypatch
):
    original_write = parquet_groups._write_groups

    def write_twice(*args):
        *task_args, batches = args
        batches = list(batches)
        list(original_write(*task_args, batches))
        return original_write(*task_args, batches)

    monkeypatch.setattr(parquet_groups, "_write_groups", write_twice)
    df = frame(f"{FILE_SCHEMA}, v long", [(1, "t", "a", 5)] * 3)
    assert (
        import_rows({"t": [metadata(("v", "long")), add("a")]}, df, tmp_path)
        .first()
        .num_rows
        == 3
    )
    assert_rows_equal(Lake(spark, tmp_path / "1").table("t").read(), [(5,)] * 3)
