import shutil
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeshift import storage
from lakeshift.errors import VersionUnavailableError
from lakeshift.lake.compaction import compact
from lakeshift.lake.lakehouse import Lake, TableFolder, build_name_filter
from lakeshift.lake.layout import compute_version_statistics, compute_partition_sizes
from lakeshift.lake.table import LakeTable, utc_now
from lakeshift.lake.vacuum import VacuumTotals, find_expired_files, vacuum
from lakeshift.plans.maintenance import maintain_tables
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    get_data_files,
    read_tree,
    crash_at_commit,
)


def with_fixed_clock(table: LakeTable, day: int) -> LakeTable:
    return LakeTable(
        table.spark, table.path, lambda: datetime(2024, 6, day, tzinfo=UTC)
    )


def count_files_per_partition(table: LakeTable) -> dict:
    return dict(compute_partition_sizes(table).drop("size_bytes").collect())


def test_compaction_only_rewrites_partitions_with_multiple_small_files(lake, frame):
    table = lake.table("t")
    table.create(frame("p string, v int", [("a b", 1), (None, 1), ("alone", 1)]), ["p"])
    table.append(frame("p string, v int", [("a b", 1), (None, None)]))
    commit = compact(table)
    assert (commit.version, commit.operation, commit.metrics) == (
        2,
        "OPTIMIZE",
        {"files_removed": 4, "files_added": 2},
    )
    assert count_files_per_partition(table) == {"a b": 1, None: 1, "alone": 1}
    assert len(get_data_files(table, 0) & get_data_files(table)) == 1
    assert_rows_equal(table.read(), table.read(1))
    assert compact(table) is None


def test_partition_columns_do_not_collide_with_file_metadata_columns(lake, frame):
    table = lake.table("t")
    df = frame("v int, path string, length int, content string", [(1, "a/b", 2, None)])
    table.create(df, ["path", "length", "content"])
    table.append(df)
    compact(table)
    assert_rows_equal(
        compute_partition_sizes(table).drop("size_bytes"), [("a/b", 2, None, 1)]
    )
    assert_rows_equal(table.read(), [(1, "a/b", 2, None)] * 2)


def test_compaction_splits_skewed_partition_and_skips_large_files(spark, lake):
    def make_skewed_df(num_rows: int, hot_fraction: float):
        partition = F.when(F.col("id") < num_rows * hot_fraction, "hot").otherwise(
            "cold"
        )
        return spark.range(num_rows).select(
            F.xxhash64("id", F.rand()).alias("v"), partition.alias("p")
        )

    table = lake.table("t")
    (large_load,) = table.create(make_skewed_df(40_000, 1), ["p"]).loads
    for _ in range(6):
        table.append(make_skewed_df(8_000, 0.99))
    assert large_load in compact(table, target_bytes=160_000).loads
    assert count_files_per_partition(table) == {"hot": 4, "cold": 1}
    assert_rows_equal(table.read(), table.read(6))


def test_vacuum_keeps_versions_current_during_retention_period(lake, frame):
    table = lake.table("t")
    for day, mode in [
        (1, "create"),
        (5, "overwrite"),
        (10, "append"),
        (27, "overwrite"),
    ]:
        with_fixed_clock(table, day).write(frame("day int", [(day,)]), mode)
    assert find_expired_files(with_fixed_clock(table, 30)).count() == 1
    assert table.is_stored(0)
    assert_rows_equal(vacuum(with_fixed_clock(table, 30)).select("deleted"), [(True,)])
    assert_rows_equal(
        compute_version_statistics(table),
        [(0, False, None), (1, True, 1), (2, True, 2), (3, True, 1)],
    )
    assert_rows_equal(table.read(2), [(5,), (10,)])
    assert table.history().count() == 4
    for operation in (table.read, table.restore):
        with pytest.raises(VersionUnavailableError):
            operation(0)


def test_uncommitted_files_expire_based_on_file_age(spark, lake, frame):
    table = lake.table("t")
    table.create(frame("v int", [(1,)]))
    with crash_at_commit(table, 1), pytest.raises(SimulatedCrash):
        table.append(frame("v int", [(2,)]))
    assert vacuum(table).count() == 0
    assert (
        vacuum(
            LakeTable(spark, table.path, lambda: utc_now() + timedelta(days=8))
        ).count()
        == 1
    )
    assert_rows_equal(table.read(), [(1,)])


def test_vacuum_reports_but_does_not_delete_files_from_other_runs(
    spark, lake, frame, tmp_path
):
    source_table = with_fixed_clock(lake.table("t"), 1)
    source_table.create(frame("v int", [(1,)]))
    source_table.overwrite(frame("v int", [(2,)]))
    shutil.copytree(
        storage.resolve_file_system(source_table.path)[1], tmp_path / "_inherited"
    )
    files_before = read_tree(tmp_path / "_inherited")
    (expired_file,) = vacuum(LakeTable(spark, tmp_path / "_inherited")).collect()
    assert not expired_file.deleted and storage.exists(expired_file.path)
    report = maintain_tables(TableFolder(spark, tmp_path)).report.filter(
        "step = 'vacuum'"
    )
    assert_rows_equal(
        report.select(*VacuumTotals._fields), [(0, 0, 1, expired_file.size_bytes)]
    )
    assert read_tree(tmp_path / "_inherited") == files_before


def test_maintenance_continues_after_corrupt_table(spark, lake, frame):
    for name, modes in [
        ("fact_a", ["append", "append"]),
        ("fact_b", ["create", "overwrite"]),
        ("other", ["create"]),
    ]:
        for mode in modes:
            with_fixed_clock(lake.table(name), 1).write(frame("v int", [(1,)]), mode)
    # Simulate a truncated commit record.
    storage.create_text(lake.table("fact_broken").ledger.record_path(0), '{"version"')

    maintenance = maintain_tables(
        Lake(spark, lake.root), build_name_filter(starts_with=["fact"])
    )
    assert_rows_equal(
        maintenance.report.drop(*VacuumTotals._fields).withColumn(
            "error", F.col("error").contains("damaged")
        ),
        [
            ("fact_a", "vacuum", "ok", 2, 0, 2, None),
            ("fact_a", "compact", "ok", 2, 0, 1, None),
            ("fact_b", "vacuum", "ok", 1, 1, 1, None),
            ("fact_b", "compact", "ok", 1, 1, 1, None),
            ("fact_broken", "vacuum", "failed", None, None, None, True),
            ("fact_broken", "compact", "failed", None, None, None, True),
        ],
    )
    assert_rows_equal(maintenance.expired.select("table_name"), [("fact_b",)])
    assert_rows_equal(
        maintenance.report.agg(F.sum("deleted_files"), F.sum("left_files")), [(1, 0)]
    )
    assert_rows_equal(
        maintenance.history.groupBy("table_name").count(),
        [("fact_a", 3), ("fact_b", 2)],
    )


def test_compaction_runs_after_vacuum_failure(lake, frame):
    for _ in range(2):
        lake.table("t").append(frame("v int", [(1,)]))
    maintenance = maintain_tables(lake, retention=timedelta(hours=-1))
    expected = [("vacuum", "failed", None), ("compact", "ok", 1)]
    assert_rows_equal(
        maintenance.report.select("step", "status", "live_files"), expected
    )
    assert_rows_equal(maintenance.expired.select("table_name", "path", "deleted"), [])
