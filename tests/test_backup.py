import pytest

from lakeshift.lake.lakehouse import Lake, build_name_filter
from lakeshift.plans import backup
from lakeshift.plans.backup import back_up_tables, restore_tables
from tests.helpers import SimulatedCrash, assert_rows_equal, read_tree
from tests.logged_tables import add, metadata, remove, write_table


@pytest.fixture
def first(spark, frame, tmp_path) -> Lake:
    """A source lake with a partitioned table and a Delta table, each with two versions."""
    lake = Lake(spark, tmp_path / "first")
    lake.table("dbo/own").create(
        frame("v bigint, p string", [(1, "a b"), (2, None)]), ["p"]
    )
    lake.table("dbo/own").overwrite(frame("v bigint, p string", [(3, "c")]))
    commits = [[metadata(("v", "long")), add("a")], [remove("a"), add("_b")]]
    write_table(
        tmp_path / "first/Tables/logged", commits, {"a": {"v": [4]}, "_b": {"v": [5]}}
    )
    return lake


def test_restored_tables_preserve_history_and_accept_new_commits(
    first, lake, frame, tmp_path
):
    original_files = read_tree(first.tables_path)
    back_up_tables(first, str(tmp_path / "backup"))
    report = restore_tables(str(tmp_path / "backup"), lake)
    assert_rows_equal(
        report.select("table_name", "status"),
        [("dbo/own", "copied"), ("logged", "copied")],
    )
    assert read_tree(lake.tables_path) == original_files

    restored_table = lake.table("dbo/own")
    restored_table.append(frame("v bigint, p string", [(6, "c")]))
    assert_rows_equal(restored_table.read(0), [(1, "a b"), (2, None)])
    assert_rows_equal(restored_table.read(2), [(3, "c"), (6, "c")])
    assert [lake.source("logged").read(version).first().v for version in (0, 1)] == [
        4,
        5,
    ]
    assert (
        read_tree(first.tables_path) == read_tree(tmp_path / "backup") == original_files
    )


def test_incremental_backup_copies_only_new_files(first, tmp_path):
    def run_backup() -> list[tuple]:
        return (
            back_up_tables(
                first, str(tmp_path / "backup"), build_name_filter(["logged"])
            )
            .select("files_copied")
            .collect()
        )

    assert (run_backup(), run_backup()) == ([(4,)], [(0,)])
    write_table(tmp_path / "first/Tables/logged", [], {"c": {"v": [6]}})
    assert run_backup() == [(1,)]
    assert [path.name for path in (tmp_path / "backup").iterdir()] == ["logged"]


def test_interrupted_restore_exposes_no_incomplete_versions(first, lake, monkeypatch):
    def copy_then_crash(*args):
        original_copy_files(*args)
        raise SimulatedCrash

    original_copy_files = backup.copy_files
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(backup, "copy_files", copy_then_crash)
        restore_tables(first.tables_path, lake)
    assert lake.table_names() == []
    restore_tables(first.tables_path, lake)
    assert read_tree(lake.tables_path) == read_tree(first.tables_path)


def test_restore_does_not_overwrite_table_with_divergent_history(first, lake, frame):
    lake.table("dbo/own").create(frame("other int", [(0,)]))
    original_files = read_tree(lake.table("dbo/own").path)
    report = restore_tables(first.tables_path, lake)
    assert_rows_equal(
        report.select("table_name", "status"),
        [("dbo/own", "failed"), ("logged", "copied")],
    )
    assert read_tree(lake.table("dbo/own").path) == original_files
    with pytest.raises(ValueError, match="outside the lake"):
        back_up_tables(lake, lake.path("Files/backup"))
    assert (
        restore_tables(first.tables_path, lake, build_name_filter(["absent"])).count()
        == 0
    )
