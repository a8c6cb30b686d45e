import hashlib

import pytest
from pyspark.sql import functions as F

from lakeshift import storage
from lakeshift.plans.copy_tables import copy_tables, export_tables
from lakeshift.plans.land_files import (
    export_files,
    ingest_files,
    ingest_repositories,
    get_ingestion_manifest,
)
from lakeshift.sources import file_tree
from lakeshift.sources.parquet import read_parquet
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    read_tree,
    crash_at_commit,
    write_tree,
)

TREE = {
    "empty.txt": b"",
    "_hidden/.dot": b"hidden",
    "a b/100%25 [x]+é#.csv": b"same",
    "a b/deep/er/Case.csv": b"same",
    "a b/deep/er/case.csv": b"\xff\x00",
    "not packed.gz": b"plain",
}


@pytest.mark.parametrize("folders_per_task", [1000, 1])
def test_list_tree_returns_all_files_and_folders(
    spark, tmp_path, monkeypatch, folders_per_task
):
    monkeypatch.setattr(file_tree, "FOLDERS_PER_TASK", folders_per_task)
    listing = file_tree.list_tree(spark, write_tree(tmp_path, TREE)).drop("modified_at")
    folders = [
        (path, True, None) for path in ("_hidden", "a b", "a b/deep", "a b/deep/er")
    ]
    assert_rows_equal(
        listing,
        folders + [(path, False, len(content)) for path, content in TREE.items()],
    )


def test_ingest_preserves_paths_and_contents(lake, tmp_path):
    report = ingest_files(lake, write_tree(tmp_path / "in", TREE), "/Files/landing/")
    expected = {f"Files/landing/{path}": content for path, content in TREE.items()}
    assert read_tree(lake.path("Files/landing")) == TREE
    assert_rows_equal(
        report,
        [
            (path, len(c), hashlib.sha256(c).hexdigest(), "created")
            for path, c in expected.items()
        ],
    )
    assert_rows_equal(
        file_tree.compute_tree_checksums(lake.spark, lake.root).filter(
            "rel_path LIKE 'Files/%'"
        ),
        report.drop("outcome"),
    )


def test_single_file_is_ingested_and_exported_under_target_name(lake, tmp_path):
    ingest_files(
        lake, write_tree(tmp_path / "in", TREE) + "/not packed.gz", "Files/renamed.gz"
    )
    assert read_tree(lake.path("Files")) == {"renamed.gz": b"plain"}
    export_files(lake, "Files/renamed.gz", str(tmp_path / "out"))
    assert read_tree(tmp_path / "out") == {"renamed.gz": b"plain"}


def test_invalid_paths_are_rejected(lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        ingest_files(lake, str(tmp_path / "absent"), "Files/landing")
    for invalid_target in ("Tables/t", "Files/../..", "Filesystem"):
        with pytest.raises(ValueError):
            ingest_files(lake, str(tmp_path), invalid_target)
    with pytest.raises(ValueError, match="outside the lake"):
        export_files(lake, "Files", lake.path("Files/copy"))


def test_ingest_retry_reports_same_outcomes_as_uninterrupted_run(lake, tmp_path):
    ingest_files(
        lake,
        write_tree(tmp_path / "old", {"same": b"1", "changed": b"1", "left": b"1"}),
        "Files",
    )
    updated_dir = write_tree(
        tmp_path / "new", {"same": b"1", "changed": b"2", "new": b""}
    )
    with crash_at_commit(get_ingestion_manifest(lake), 1), pytest.raises(
        SimulatedCrash
    ):
        ingest_files(lake, updated_dir, "Files")
    outcomes = ingest_files(lake, updated_dir, "Files").select("target_path", "outcome")
    assert_rows_equal(
        outcomes,
        [
            ("Files/same", "unchanged"),
            ("Files/changed", "replaced"),
            ("Files/new", "created"),
        ],
    )
    assert read_tree(lake.path("Files")) == {
        "same": b"1",
        "changed": b"2",
        "left": b"1",
        "new": b"",
    }


REPOSITORIES = {
    "one/data/sub/.notes": "\ufeffé\r\n".encode(),
    "one/data/empty": b"",
    "one/data/latin": "é!".encode("latin-1"),
    "one/data/cut off": "🌱".encode()[:-1],
    "one/data_old/a": b"a",
    "one/.git/HEAD": b"main",
    "two/data": b"a file",
    "loose": b"in no repository",
}


def test_ingest_repositories_loads_only_utf8_files_from_subfolder(lake, tmp_path):
    report = ingest_repositories(
        lake, write_tree(tmp_path / "in", REPOSITORIES), "Files/repos", "/data"
    )
    statuses = {
        "sub/.notes": "loaded",
        "empty": "loaded",
        "latin": "rejected",
        "cut off": "rejected",
    }
    assert_rows_equal(
        report.select("target_path", "status"),
        [(f"Files/repos/one/{p}", s) for p, s in statuses.items()],
    )
    assert read_tree(lake.root) == {
        "Files/repos/one/sub/.notes": "\ufeffé\r\n".encode(),
        "Files/repos/one/empty": b"",
    }


@pytest.mark.parametrize(
    ("without", "of_git"), [([], {"one/.git/HEAD"}), ([".git"], set())]
)
def test_ingest_repositories_defaults_to_entire_tree(lake, tmp_path, without, of_git):
    ingest_repositories(
        lake, write_tree(tmp_path / "in", REPOSITORIES), "Files", without=without
    )
    work_tree = {"one/data/sub/.notes", "one/data/empty", "one/data_old/a", "two/data"}
    assert set(read_tree(lake.path("Files"))) == work_tree | of_git


def test_export_includes_only_files_matching_filter(lake, tmp_path):
    write_tree(lake.path("Files"), TREE)
    file_filter = F.col("path").startswith("Files/a b/") | (F.col("size_bytes") == 0)
    for _ in range(2):
        export_files(lake, "Files/", str(tmp_path / "out"), file_filter)
    assert read_tree(tmp_path / "out") == {
        path: TREE[path] for path in TREE if path.endswith((".csv", ".txt"))
    }
    assert read_tree(lake.path("Files")) == TREE


def test_copied_tables_are_independent_of_source(lake, frame):
    source = lake.folder("Files/incoming")
    source.table("t").create(frame("v int, p int", [(0, 0)]), ["p"])
    source.table("t").overwrite(frame("v int, p int", [(1, None), (2, 2)]))
    original_files = read_tree(source.tables_path)
    report = copy_tables(source, lake, {"t": "renamed", "absent": "absent"})
    assert_rows_equal(
        report.select("target_name", "status"),
        [("renamed", "copied"), ("absent", "failed")],
    )
    copied_table = lake.table("renamed")
    assert copied_table.partition_by == ["p"]
    assert_rows_equal(copied_table.read(), [(1, None), (2, 2)])
    assert all("/Tables/renamed/" in file for file in copied_table.read().inputFiles())
    assert read_tree(source.tables_path) == original_files


@pytest.mark.parametrize(
    "renames_folders", [True, False], ids=["by renaming", "file by file in tasks"]
)
def test_export_replaces_and_archives_previous_export(
    spark, lake, frame, tmp_path, monkeypatch, renames_folders
):
    monkeypatch.setattr(storage, "renames_folders", lambda uri: renames_folders)
    for name in ("B", "a", "b"):
        lake.table(name).create(frame("v int", [(1,)]))
    table_filter = F.col("table_path") >= "Tables/b"
    export_tables(lake, str(tmp_path / "out"), table_filter)
    lake.table("b").overwrite(frame("v int", [(2,)]))
    assert_rows_equal(
        export_tables(lake, str(tmp_path / "out"), table_filter).select(
            "table_name", "status"
        ),
        [("b", "exported")],
    )
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "_replaced",
        "b",
    ]
    assert_rows_equal(read_parquet(spark, tmp_path / "out" / "b"), [(2,)])
    assert_rows_equal(
        read_parquet(spark, next((tmp_path / "out" / "_replaced").iterdir())), [(1,)]
    )


def test_read_parquet_ignores_temporary_folder(spark, frame, tmp_path):
    source_df = frame("p tinyint, v string", [(1, "a"), (None, "")])
    for folder in (tmp_path / "t", tmp_path / "t" / "_temporary"):
        source_df.write.partitionBy("p").parquet(str(folder))
    result_df = read_parquet(spark, tmp_path / "t", source_df.schema)
    assert result_df.schema == source_df.schema
    assert_rows_equal(result_df, source_df)
