"""Manage the working folders owned by this process. No other module deletes folders.

Intermediate results are written under ``spark.checkpoint.dir``, which all executors can access, so
losing an executor causes a re-read rather than a job failure.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakeshift import storage

_owned_folders: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared working folder. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeshift-"))
        checkpoint_dir = sc.getCheckpointDir()
    return storage.qualify_path(spark, checkpoint_dir)


def allocate_folder(parent: str, prefix: str) -> str:
    """Generate a unique folder path and register it as owned by this process, without creating the folder."""
    folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def list_owned_folders(parent: str) -> list[str]:
    """List the folders directly under ``parent`` that this process owns."""
    return sorted(
        folder
        for folder in _owned_folders.copy()
        if folder.rpartition("/")[0] == parent
    )


def discard(folder: str) -> None:
    """Delete a folder owned by this process. Raise ``PermissionError`` for any other path."""
    if folder not in _owned_folders:
        raise PermissionError(f"{folder} was not made by this process")
    if storage.exists(folder):
        file_system, path = storage.resolve_file_system(folder)
        file_system.delete_dir(path)
    _owned_folders.remove(folder)


def allocate_output_folder(spark: SparkSession, label: str) -> str:
    """Allocate a shared folder for persistent output."""
    return allocate_folder(shared_root(spark), f"{label}-")


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """Allocate a shared folder that is deleted at process exit, unless it is discarded earlier."""
    folder = allocate_output_folder(spark, label)

    @atexit.register
    def clean_up_on_exit() -> None:
        if folder in _owned_folders:
            discard(folder)

    return folder


@contextmanager
def staging_folder(parent: str) -> Iterator[str]:
    """Yield a staging folder under ``parent`` and delete it when the context exits."""
    folder = allocate_folder(parent, "_staging-")
    try:
        yield folder
    finally:
        discard(folder)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to a new Parquet folder and reading it back.

    This truncates the lineage and gives the optimizer accurate size statistics, so it broadcasts the
    result only when it is small.
    """
    spark = rows.sparkSession
    folder = folder or allocate_scratch_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(storage.escape_glob(folder))


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column, folder: str | None = None
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also observe named aggregate metrics during the write to avoid an extra job."""
    observation = Observation()
    return materialize(rows.observe(observation, *metrics), folder), observation.get
