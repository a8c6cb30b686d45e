"""Find data files that are not referenced by any version within the retention period."""

from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift import storage, workspace
from lakeshift.functions.dates import to_epoch_ms
from lakeshift.lake.file_set import LOAD_PREFIX, extract_load_name, relative_file_path
from lakeshift.lake.table import LakeTable
from lakeshift.sources.file_tree import spread

DEFAULT_RETENTION = timedelta(hours=168)


class VacuumTotals(NamedTuple):
    """Counts and sizes of expired files that were deleted, or skipped because another run wrote them."""

    deleted_files: int | None = None
    deleted_bytes: int | None = None
    left_files: int | None = None
    left_bytes: int | None = None


def find_expired_files(
    table: LakeTable, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Return the ``load``, full ``path`` and ``size_bytes`` of each expired file without deleting anything.

    A version is retained if it was current at any point in the retention period, so the latest is always retained.
    Uncommitted files expire by modification time, which protects in-progress writes.
    """
    if retention < timedelta(0):
        raise ValueError("The retention period cannot be negative")
    cutoff_ms = to_epoch_ms(table.clock() - retention)
    oldest_retained = table.ledger.version_at(cutoff_ms) or 0

    commits_df = table.ledger.records(table.spark)
    is_retained = F.col("version") >= oldest_retained
    loads_df = commits_df.select(
        "version", F.explode(F.map_keys("loads")).alias("load")
    )
    ref_counts_df = loads_df.groupBy("load").agg(F.count_if(is_retained).alias("users"))
    superseded_df = (
        commits_df.filter(is_retained)
        .select(F.explode("superseded").alias("file"))
        .groupBy("file")
        .count()
    )

    # A file is unused if it is superseded in every retained version that references its load.
    is_unused = F.col("users") == F.zeroifnull("count")
    return (
        _list_stored_files(table)
        .join(ref_counts_df, "load", "left")
        .join(superseded_df, "file", "left")
        .filter(F.coalesce(is_unused, F.unix_millis("modificationTime") < cutoff_ms))
        .select(
            "load",
            F.concat(F.lit(f"{table.data_folder}/"), "file").alias("path"),
            "size_bytes",
        )
    )


def vacuum(table: LakeTable, retention: timedelta = DEFAULT_RETENTION) -> DataFrame:
    """Delete expired files written by this process and return a report of all expired files.

    This package never deletes files written by an earlier run or another writer. Those files are reported with
    ``deleted`` set to false, for cleanup by the storage system's own deletion or lifecycle tools.
    """
    owned_loads = [
        folder.rpartition("/")[2]
        for folder in workspace.list_owned_folders(table.data_folder)
    ]
    expired_df = find_expired_files(table, retention)
    report_df = workspace.materialize(
        expired_df.select(
            "path", "size_bytes", F.col("load").isin(owned_loads).alias("deleted")
        )
    )
    to_delete_df = report_df.filter("deleted").select("path")
    if owned_loads and not to_delete_df.isEmpty():
        spread(to_delete_df, "path").mapInArrow(
            _delete_files, to_delete_df.schema
        ).write.format("noop").mode("append").save()
    return report_df


def summarize_vacuum(report_df: DataFrame) -> VacuumTotals:
    """Aggregate a ``vacuum`` report into file counts and byte totals."""
    size_cols = [
        F.when(condition, F.col("size_bytes"))
        for condition in (F.col("deleted"), ~F.col("deleted"))
    ]
    agg_exprs = [
        expr
        for size in size_cols
        for expr in (F.count(size), F.zeroifnull(F.sum(size)))
    ]
    return VacuumTotals(*report_df.agg(*agg_exprs).first())


def _list_stored_files(table: LakeTable) -> DataFrame:
    files_df = table.spark.read.load(
        storage.escape_glob(table.path), "binaryFile", recursiveFileLookup=True
    )
    uri = F.col("_metadata.file_path")
    return files_df.filter(uri.contains(f"/data/{LOAD_PREFIX}")).select(
        relative_file_path(uri).alias("file"),
        extract_load_name(relative_file_path(uri)).alias("load"),
        F.col("length").alias("size_bytes"),
        "modificationTime",
    )


def _delete_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["path"].to_pylist():
            # On a task retry, some files may already have been deleted.
            if storage.exists(uri):
                file_system, path = storage.resolve_file_system(uri)
                file_system.delete_file(path)
        yield batch
