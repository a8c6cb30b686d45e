from types import SimpleNamespace

import pytest

from lakeshift import storage, workspace
from tests.helpers import assert_rows_equal, write_tree


def test_materialize_writes_under_shared_root(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    shared_root = storage.resolve_file_system(workspace.shared_root(spark))[1]
    assert all(
        storage.is_within(storage.resolve_file_system(file)[1], shared_root)
        for file in materialized_df.inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(cluster_session)


def test_cleanup_removes_only_workspace_owned_directories(spark, tmp_path):
    parent_dir = storage.qualify_path(
        spark, write_tree(tmp_path, {"kept.txt": b"kept"})
    )
    with pytest.raises(ZeroDivisionError), workspace.staging_folder(
        parent_dir
    ) as staging_dir:
        storage.create_text(f"{staging_dir}/work.txt", "work")
        raise ZeroDivisionError
    with pytest.raises(PermissionError):
        workspace.discard(parent_dir)
    assert storage.list_child_names(parent_dir) == ["kept.txt"]


def test_paths_are_normalized_and_traversal_is_rejected(spark):
    assert storage.qualify_path(spark, "/a b/c/") == "file:///a b/c"
    assert storage.qualify_path(spark, "s3a://bucket/lake/") == "s3a://bucket/lake"
    assert storage.normalize_relative_path("/Files\\./landing/") == "Files/landing"
    with pytest.raises(ValueError, match="leaves"):
        storage.normalize_relative_path("Files/../..")
