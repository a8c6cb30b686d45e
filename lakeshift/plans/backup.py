"""Back up and restore lake tables with their full version history.

Ledgers and commit logs reference files by relative path, so a byte-for-byte copy of a table's folder preserves
its history. Spark tasks copy the files of all tables in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import storage, workspace
from lakeshift.errors import TableExistsError
from lakeshift.frames import create_local_dataframe
from lakeshift.lake.lakehouse import (
    Lake,
    TableFolder,
    encode_table_name,
    decode_table_name_column,
)
from lakeshift.lake.ledger import LEDGER_FOLDER
from lakeshift.logs.actions import LOG_FOLDER
from lakeshift.plans.per_table import run_with_retry, map_concurrently
from lakeshift.sources.file_tree import copy_files, list_files

_HISTORY_FOLDERS = (LEDGER_FOLDER, LOG_FOLDER)


def back_up_tables(
    lake: Lake, destination: str, where: Column | None = None
) -> DataFrame:
    """Copy all tables, or those matching ``where``, to ``<destination>/<name>``; see ``copy_tables_with_history``."""
    backup = TableFolder(lake.spark, destination)
    if storage.is_within(backup.tables_path, lake.root):
        raise ValueError("A backup must be written outside the lake")
    return copy_tables_with_history(lake, backup, where)


def restore_tables(
    backup_path: str, lake: TableFolder, where: Column | None = None
) -> DataFrame:
    """Restore all tables in a backup, or those matching ``where``, to a lake; see ``copy_tables_with_history``."""
    return copy_tables_with_history(TableFolder(lake.spark, backup_path), lake, where)


def copy_tables_with_history(
    source: TableFolder, target: TableFolder, where: Column | None = None
) -> DataFrame:
    """Copy the history and all stored files of tables, including log-based ones, and return a per-table report.

    No version is created or modified. Data files are copied first, so the target never exposes a version whose
    files are missing. Files already in the target are skipped, so resumed and recurring copies are incremental.

    A table's status is ``copied``, with ``files_copied`` and ``bytes_copied``, or ``failed`` if the target has a
    table of the same name with a different history; that table is left unchanged.
    """
    if not storage.is_folder(source.tables_path):
        raise FileNotFoundError(f"There is no folder at {source.tables_path}")
    spark = source.spark
    names = source.table_names(where)
    storage.make_folder(target.tables_path)

    def validate_history(name: str) -> tuple[str, str, str | None]:
        outcome = run_with_retry(
            f"Copying {name}", lambda: _require_compatible_history(source, target, name)
        )
        return name, "failed" if outcome.error else "copied", outcome.error

    validation_results = map_concurrently(spark, validate_history, names)
    folders = [
        encode_table_name(name)
        for name, status, _ in validation_results
        if status == "copied"
    ]
    history_folders = [
        f"{folder}/{subfolder}" for folder in folders for subfolder in _HISTORY_FOLDERS
    ]
    # List commit files before data files, so a concurrent commit cannot be copied without its data.
    commit_files = list_files(spark, source.tables_path, folders=history_folders)
    data_files = list_files(spark, source.tables_path, folders=folders)
    data_files = data_files.filter(~F.split("rel_path", "/")[1].isin(*_HISTORY_FOLDERS))
    existing_files = list_files(spark, target.tables_path, folders=folders)

    def copy_new_files(files: DataFrame) -> DataFrame:
        new_files = files.join(existing_files, ["rel_path", "size_bytes"], "left_anti")
        files_to_copy = new_files.withColumn(
            "target", F.concat(F.lit(f"{target.tables_path}/"), "rel_path")
        )
        return copy_files(files_to_copy, target.tables_path)

    table_name = decode_table_name_column(F.substring_index("rel_path", "/", 1)).alias(
        "table_name"
    )
    totals = (
        copy_new_files(data_files)
        .unionByName(copy_new_files(commit_files))
        .groupBy(table_name)
        .agg(
            F.count("*").alias("files_copied"),
            F.sum("size_bytes").alias("bytes_copied"),
        )
    )
    report = create_local_dataframe(
        spark, validation_results, "table_name string, status string, error string"
    )
    report = report.join(totals, "table_name", "left").fillna(0)
    return workspace.materialize(
        report.select("table_name", "status", "files_copied", "bytes_copied", "error")
    )


def _require_compatible_history(
    source: TableFolder, target: TableFolder, name: str
) -> None:
    """Raise if the target table exists and its latest commit file is missing or different in the source."""
    source_path = source.table(name).path
    target_path = target.table(name).path
    for subfolder in _HISTORY_FOLDERS:
        commits = [
            child
            for child in storage.list_child_names(f"{target_path}/{subfolder}")
            if child.removesuffix(".json").isdigit()
        ]
        for latest_commit in (f"{subfolder}/{commit}" for commit in commits[-1:]):
            source_file = f"{source_path}/{latest_commit}"
            target_file = f"{target_path}/{latest_commit}"
            if not storage.exists(source_file) or storage.read_bytes(
                source_file
            ) != storage.read_bytes(target_file):
                raise TableExistsError(
                    f"{target_path} holds a table with another history"
                )
