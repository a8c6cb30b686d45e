import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, date, datetime
from threading import Barrier

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshift import errors, storage
from lakeshift.lake.lakehouse import (
    encode_table_name,
    build_name_filter,
    decode_table_name,
)
from lakeshift.lake.layout import compute_file_statistics
from lakeshift.lake.sql import query_tables, write_query_result
from lakeshift.lake.table import LakeTable
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    get_query_plan,
    crash_at_commit,
    write_tree,
)

SCHEMA = "id bigint, `Lead investors` string"
ROWS = [(1, " a\n"), (1, " a\n"), (None, ""), (2, None)]


def test_create_fails_if_table_exists(lake, frame):
    table = lake.table("deals")
    with pytest.raises(errors.TableNotFoundError):
        table.read()
    table.create(frame(SCHEMA, ROWS))
    with pytest.raises(errors.TableExistsError):
        table.create(frame(SCHEMA, []))
    assert table.read().columns == ["id", "Lead investors"]
    assert_rows_equal(table.read(), ROWS)
    assert_rows_equal(
        table.history().select("commit_version", "write_mode", "added_rows"),
        [(0, "ErrorIfExists", 4)],
    )
    assert table.read(row_limit=3).count() == 3


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(lake, frame):
    table = lake.table("deals")
    table.append(frame(SCHEMA, ROWS))
    table.append(frame("`Lead investors` string, id bigint", [("b", 3)]))
    with pytest.raises(errors.SchemaMismatchError):
        table.append(frame("id string, `Lead investors` string", [("4", "c")]))
    assert table.version == 1
    assert_rows_equal(table.read(), [*ROWS, (3, "b")])


def test_overwrite_can_read_from_target_and_change_schema(lake, frame):
    table = lake.table("deals")
    table.create(frame(SCHEMA, ROWS), ["id"])
    table.overwrite(table.read().filter("id = 1"))
    assert table.partition_by == ["id"]
    table.overwrite(table.read().agg(F.count("*").alias("deals")))
    assert table.partition_by == []
    assert_rows_equal(table.read(), [(2,)])
    assert_rows_equal(table.read(0), ROWS)
    for unknown_version in (-1, 3):
        with pytest.raises(errors.UnknownVersionError):
            table.read(unknown_version)


STEP = st.tuples(
    st.sampled_from(["append", "overwrite", "restore"]), st.lists(st.integers(0, 3))
)


@settings(max_examples=6)
@given(st.lists(STEP, min_size=2, max_size=5))
def test_every_version_matches_reference_model(lake, frame, steps):
    table, model = lake.table(uuid.uuid4().hex), [[]]
    table.create(frame("n int", []))
    for mode, numbers in steps:
        if mode == "restore":
            table.restore(len(numbers) % len(model))
            model.append(model[len(numbers) % len(model)])
        else:
            table.write(frame("n int", zip(numbers)), mode)
            model.append(numbers + (model[-1] if mode == "append" else []))
    for version, numbers in enumerate(model):
        assert_rows_equal(table.read(version), zip(numbers))


def test_partition_columns_preserve_type_position_and_values(lake, frame):
    schema = "month tinyint, v int, `desk.name` string, day date"
    rows = [
        (1, 1, "007", date(2024, 1, 2)),
        (None, 2, "a/b=50% {x}", None),
        (12, 3, None, date(2024, 1, 2)),
    ]
    table = lake.table("deals")
    table.create(frame(schema, rows), ["month", "desk.name", "day"])
    assert table.read().schema == frame(schema, []).schema
    assert_rows_equal(table.read(), rows)
    assert "PartitionFilters: [isnotnull(month" in get_query_plan(
        table.read().filter("month = 12")
    )


def test_empty_string_partition_value_is_rejected(lake, frame):
    with pytest.raises(Exception, match="holds empty text"):
        lake.table("deals").create(frame(SCHEMA, ROWS), ["Lead investors"])
    assert not lake.table("deals").exists()


def test_uncommitted_write_is_not_visible_to_readers(lake, frame):
    table = lake.table("deals")
    table.create(frame(SCHEMA, ROWS))
    with crash_at_commit(table, 1), pytest.raises(SimulatedCrash):
        table.append(frame(SCHEMA, [(7, "lost")]))
    assert_rows_equal(table.read(), ROWS)
    table.append(frame(SCHEMA, [(8, "kept")]))
    assert_rows_equal(table.read(), [*ROWS, (8, "kept")])


def test_commit_on_stale_base_version_fails(lake, frame):
    table = lake.table("deals")
    base = table.create(frame(SCHEMA, ROWS))
    table.append(frame(SCHEMA, ROWS))
    with pytest.raises(errors.ConcurrentWriteError):
        table.commit(base, table.files_of(base), "WRITE", "Overwrite", 0)


def test_only_one_concurrent_commit_of_same_version_succeeds(lake, frame, monkeypatch):
    def exists_with_barrier(uri: str) -> bool:
        found = original_exists(uri)
        barrier.wait(10)
        return found

    table = lake.table("deals")
    original_exists = storage.exists
    barrier = Barrier(2)
    base = table.create(frame(SCHEMA, ROWS))
    with monkeypatch.context() as patch, ThreadPoolExecutor(2) as executor:
        patch.setattr(storage, "exists", exists_with_barrier)
        futures = {
            name: executor.submit(
                table.ledger.add, replace(base, version=1, operation=name)
            )
            for name in "AB"
        }
    assert futures.pop(table.ledger.get().operation).exception() is None
    assert [type(future.exception()) for future in futures.values()] == [
        errors.ConcurrentWriteError
    ]


def test_read_fails_on_missing_data_file(spark, lake):
    table = lake.table("numbers")
    table.create(spark.range(0, 10, 1, 2))
    first_file, _ = storage.list_parquet_files(table.data_folder)
    storage.move(
        f"{table.data_folder}/{first_file}", lake.path("Files/misplaced.parquet")
    )
    with pytest.raises(errors.VersionUnavailableError):
        table.read()


def test_commit_timestamps_are_monotonic_and_resolve_to_versions(spark, lake, frame):
    days = iter([1, 10, 5])
    table = LakeTable(
        spark,
        lake.path("Tables/deals"),
        lambda: datetime(2024, 6, next(days), tzinfo=UTC),
    )
    for _ in range(3):
        table.append(frame(SCHEMA, ROWS))
    assert [
        (row.commit_version, row.committed_at.day) for row in table.history(2).collect()
    ] == [(2, 10), (1, 10)]
    assert table.version_at(datetime(2024, 6, 9)) == 0
    with pytest.raises(errors.UnknownVersionError):
        table.version_at(datetime(2024, 5, 1))


def test_only_folders_with_commit_history_are_listed_as_tables(lake, frame):
    names = ["Fact_YEAR", "a/b:50%", "dim_x", "gold_fact"]
    for name in names:
        lake.table(name).create(frame(SCHEMA, []))
    write_tree(
        lake.tables_path,
        {"Month=7/part.parquet": b"", "_temporary/0": b"", "notes.txt": b""},
    )
    assert lake.table_names() == names
    assert lake.table_names(build_name_filter(contains=["fact", "dim"])) == [
        "dim_x",
        "gold_fact",
    ]
    assert lake.table_names(
        build_name_filter(["a/b:50%"], starts_with=["fact", "dim"])
    ) == ["a/b:50%", "dim_x"]
    with pytest.raises(ValueError, match="not a table name"):
        lake.table("..")


@given(
    st.lists(st.sampled_from(["%", "25", "2F", "20", "/", "\n", "a"]), min_size=1).map(
        "".join
    )
)
def test_table_name_encoding_round_trips(name):
    assert decode_table_name(encode_table_name(name)) == name
    if name.isprintable() and "/" not in name:
        assert encode_table_name(decode_table_name(name)) == name


def test_sql_queries_support_time_travel_by_version(spark, lake, frame):
    lake.table("my deals").create(frame(SCHEMA, ROWS))
    write_query_result(
        lake,
        "my deals",
        "SELECT 9L AS id, '{x}' AS `Lead investors` -- one more",
        {},
        "append",
    )
    query = "WITH new AS (SELECT * FROM `my deals` EXCEPT ALL SELECT * FROM old) SELECT *, '{0}' FROM new;"
    assert_rows_equal(
        query_tables(lake, query, {"my deals": "my deals", "old": ("my deals", 0)}),
        [(9, "{x}", "{0}")],
    )
    write_query_result(
        lake, "my deals", "SELECT max(id) AS top FROM d", {"d": "my deals"}
    )
    assert_rows_equal(lake.table("my deals").read(), [(9,)])
    assert not spark.catalog.tableExists("old")


def test_statistics_are_computed_per_file(lake, frame):
    table = lake.table("deals")
    table.create(frame("p int, n int", [(1, 9), (1, 10), (1, None), (2, None)]), ["p"])
    stats_df = compute_file_statistics(table, ["n"]).withColumn(
        "file_path", F.split("file_path", "/")[1]
    )
    assert_rows_equal(
        stats_df, [("p=1", "n", 3, 1, "9", "10"), ("p=2", "n", 1, 1, None, None)]
    )
