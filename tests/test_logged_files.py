"""Tests that log-based tables on storage are either read, imported and backed up with all live rows, or rejected."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift import errors
from lakeshift.lake.bulk_scan import list_current_files
from lakeshift.lake.lakehouse import Lake
from lakeshift.logs.snapshots import read_at_version
from lakeshift.plans.import_tables import import_tables
from lakeshift.session import session_settings
from lakeshift.sources.estate import LakeCollection
from lakeshift.sources.logged_table import LoggedTable
from tests.helpers import assert_rows_equal, read_tree, write_tree
from tests.logged_tables import add, metadata, remove, write_table

NUMBERS_METADATA = metadata(("v", "long"))
EDGE_CASE_FILE_NAMES = [
    "a.parquet",
    "b.parq",
    "no suffix",
    "plain/sub/c.parquet",
    "_d.parquet",
    "_hidden/.e",
]


def write_table_with_edge_case_names(folder: Path) -> Path:
    """Write six live files that each contain their index, plus a removed file with a string in the same column."""
    versions = [
        [NUMBERS_METADATA, add("dead.parquet")],
        [remove("dead.parquet"), *map(add, EDGE_CASE_FILE_NAMES)],
    ]
    files = {name: {"v": [index]} for index, name in enumerate(EDGE_CASE_FILE_NAMES)}
    return write_table(folder, versions, files | {"dead.parquet": {"v": ["text"]}})


def write_month_partitioned_table(folder: Path) -> Path:
    table_metadata = metadata(("v", "long"), ("Month", "byte"), partitions=["Month"])
    versions = [
        [
            table_metadata,
            add("Month=7/a", values={"Month": "7"}),
            add("x1/b", values={"Month": None}),
        ]
    ]
    return write_table(
        folder, versions, {"Month=7/a": {"v": [1, 1]}, "x1/b": {"v": [2]}}
    )


@pytest.fixture
def estate(spark, tmp_path) -> LakeCollection:
    tables_path = tmp_path / "lakes" / "north" / "Tables"
    write_table_with_edge_case_names(tables_path / "_stg")
    write_month_partitioned_table(tables_path / "dbo" / "orders")
    write_table(
        tables_path / "lost",
        [[NUMBERS_METADATA, add("a"), add("gone")]],
        {"a": {"v": [1]}},
    )
    return LakeCollection(spark, tmp_path / "lakes")


def test_reads_live_files_regardless_of_name_and_skips_removed_files(spark, tmp_path):
    assert_rows_equal(
        LoggedTable(spark, write_table_with_edge_case_names(tmp_path / "_stg")).read(),
        zip(range(6)),
    )


def test_large_file_is_split_across_tasks(spark, tmp_path):
    table = LoggedTable(
        spark,
        write_table(
            tmp_path, [[NUMBERS_METADATA, add("a")]], {"a": {"v": list(range(20))}}
        ),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        df = table.read()
    assert_rows_equal(df, zip(range(20)))
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_files_are_read_with_schema_from_log(spark, tmp_path):
    point_type = {
        "type": "struct",
        "fields": StructType.fromDDL("x long, y string").jsonValue()["fields"],
    }
    table_metadata = metadata(
        ("a.b", "long"), ("Text", "string"), ("added", "date"), ("point", point_type)
    )
    external = write_table(tmp_path / "elsewhere", [], {"c": {"other": [1, 2]}}) / "c"
    files = {"old": {"TEXT": ["x"], "a.b": [1], "dropped": [0], "point": [{"x": 5}]}}
    table = LoggedTable(
        spark,
        write_table(
            tmp_path / "t",
            [[table_metadata, add("old"), add(external.as_uri())]],
            files,
        ),
    )
    assert_rows_equal(
        table.read(), [(1, "x", None, (5, None)), (None,) * 4, (None,) * 4]
    )


def test_read_prunes_partitions_and_columns(spark, tmp_path):
    table = LoggedTable(spark, write_month_partitioned_table(tmp_path))
    # Simulate a corrupt data file.
    write_tree(tmp_path, {"x1/b": b"no Parquet"})
    assert_rows_equal(
        table.read(columns=["Month"], partitions=F.col("Month") > 6), [(7,), (7,)]
    )
    with pytest.raises(errors.VersionUnavailableError, match="damaged.*x1/b"):
        table.read()


def test_lake_collection_returns_all_live_rows_or_rejects_table(estate, tmp_path):
    # Simulate a corrupt data file.
    write_tree(
        write_table(
            tmp_path / "lakes/south/Tables/cut", [[NUMBERS_METADATA, add("a")]], {}
        ),
        {"a": b"PAR1"},
    )
    current = estate.current_rows(StructType.fromDDL("v long, Month tinyint"))
    orders = [("north", "dbo/orders", 0, *row) for row in [(1, 7), (1, 7), (2, None)]]
    assert_rows_equal(
        current.rows, orders + [("north", "_stg", 1, index, None) for index in range(6)]
    )
    rejections = [
        ("north", "lost", "data files are no longer stored"),
        ("south", "cut", "a data file is damaged"),
    ]
    assert_rows_equal(current.refused, rejections)


def test_lake_collection_time_travel_reads_superseded_files(estate):
    stored_df = estate.stored_rows(StructType.fromDDL("v string"), superseded=True)
    first_version_df = read_at_version(estate.log_lines(), stored_df, 0).rows
    assert_rows_equal(
        first_version_df.filter("table_name = '_stg'").select("v"), [("text",)]
    )


def test_empty_lake_collection_has_no_rows(spark, tmp_path):
    current = LakeCollection(spark, tmp_path).current_rows(StructType.fromDDL("v long"))
    assert (current.rows.count(), current.tables.count()) == (0, 0)


def test_lake_collection_import_preserves_rows_and_partitioning(
    spark, estate, tmp_path
):
    files_before = read_tree(estate.root)
    stored_df = estate.stored_rows(StructType.fromDDL("v long"))
    report = import_tables(
        estate.log_lines(), estate.listing, stored_df, str(tmp_path / "new")
    )
    assert_rows_equal(
        report.drop("lake_id", "target_name", "source_version"),
        [
            ("_stg", "copied", 6, "", None),
            ("dbo/orders", "copied", 3, "Month", None),
            ("lost", "incomplete", None, None, "data files are no longer stored"),
        ],
    )
    lake = Lake(spark, tmp_path / "new" / "north")
    assert lake.table_names() == ["_stg", "dbo/orders"]
    assert lake.table("dbo/orders").partition_by == ["Month"]
    assert lake.table("dbo/orders").read().dtypes == [
        ("v", "bigint"),
        ("Month", "tinyint"),
    ]
    assert_rows_equal(lake.table("dbo/orders").read(), [(1, 7), (1, 7), (2, None)])
    assert read_tree(estate.root) == files_before


def test_import_handles_edge_case_partition_column_names_and_types(spark, tmp_path):
    types = {
        "a/b=c %": "string",
        ".day": "date",
        "path": "decimal(5,2)",
        "Open": "boolean",
    }
    raw_values = [
        ["é: 50%25/[x]", "2024-02-29", "1.5", "true"],
        ["__HIVE_DEFAULT_PARTITION__", "2023-02-29", "1e9", ""],
    ]
    add_actions = [
        add(str(index), values=dict(zip(types, values)))
        for index, values in enumerate(raw_values)
    ]
    versions = [
        [metadata(("v", "long"), *types.items(), partitions=list(types)), *add_actions]
    ]
    write_table(
        tmp_path / "lakes/1/Tables/t", versions, {"0": {"v": [0]}, "1": {"v": [1]}}
    )
    lakes = LakeCollection(spark, tmp_path / "lakes")
    stored_df = lakes.stored_rows(StructType.fromDDL("v long, Open string"))
    import_tables(lakes.log_lines(), lakes.listing, stored_df, str(tmp_path / "new"))

    first_partition = ("é: 50%25/[x]", date(2024, 2, 29), Decimal("1.50"), True)
    expected = [
        (0, *first_partition),
        (1, "__HIVE_DEFAULT_PARTITION__", None, None, None),
    ]
    assert_rows_equal(Lake(spark, tmp_path / "new" / "1").table("t").read(), expected)
    partitions_df = list_current_files(spark, str(tmp_path / "new")).select(
        F.col("partition_values")["a/b=c %"]
    )
    assert_rows_equal(partitions_df, [row[1:2] for row in expected])
