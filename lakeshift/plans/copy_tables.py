"""Copy current table snapshots into a lake, or export them as plain files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from lakeshift import storage, workspace
from lakeshift.frames import create_local_dataframe
from lakeshift.lake.lakehouse import TableFolder, encode_table_name
from lakeshift.plans.per_table import (
    run_with_retry,
    require_unique_targets,
    map_concurrently,
)
from lakeshift.sources.csv_files import write_csv
from lakeshift.sources.file_tree import move_tree

_COPY_REPORT_SCHEMA = "table_name string, target_name string, status string, num_rows bigint, error string"
_EXPORT_REPORT_SCHEMA = "table_name string, folder string, status string, error string"
_WRITERS = {"parquet": lambda df, folder: df.write.parquet(folder), "csv": write_csv}


def copy_tables(
    source: TableFolder, lake: TableFolder, targets: Mapping[str, str] | None = None
) -> DataFrame:
    """Copy every table in a folder, or only those in ``targets``, which maps source names to target names.

    Each copy has its own data files and preserves the source's current rows, types and partitioning.
    Log-based tables are also supported as sources.
    """
    if not storage.is_folder(source.tables_path):
        raise FileNotFoundError(f"There is no folder at {source.tables_path}")
    if targets is None:
        targets = {name: name for name in source.table_names()}
    require_unique_targets(targets.items())

    def copy_table(name: str) -> int:
        table = source.source(name)
        return (
            lake.table(targets[name])
            .overwrite(table.read(), table.partition_by)
            .added_rows
        )

    def copy_and_report(name: str) -> tuple:
        outcome = run_with_retry(f"Copying {name}", lambda: copy_table(name))
        return (
            name,
            targets[name],
            outcome.status("copied"),
            outcome.result,
            outcome.error,
        )

    return create_local_dataframe(
        lake.spark,
        map_concurrently(lake.spark, copy_and_report, targets),
        _COPY_REPORT_SCHEMA,
    )


def export_tables(
    lake: TableFolder,
    destination: str,
    where: Column | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write each selected table to ``<destination>/<name>`` as plain ``parquet`` or ``csv`` files.

    Each export is staged and replaces the previous one only once it is complete. The previous export is
    archived under ``<destination>/_replaced``.
    """
    if file_format not in _WRITERS:
        raise ValueError(f"The format must be parquet or csv, not {file_format!r}")
    destination = storage.qualify_path(lake.spark, destination)
    if storage.is_within(destination, lake.tables_path):
        raise ValueError("An export must not be written among the lake's own tables")

    def export_table(name: str) -> str:
        folder = f"{destination}/{encode_table_name(name)}"
        with workspace.staging_folder(destination) as staging:
            _WRITERS[file_format](lake.source(name).read(), staging)
            if storage.exists(folder):
                move_tree(
                    lake.spark,
                    folder,
                    workspace.allocate_folder(
                        f"{destination}/_replaced", f"{encode_table_name(name)}-"
                    ),
                )
            move_tree(lake.spark, staging, folder)
        return folder

    def export_and_report(name: str) -> tuple:
        outcome = run_with_retry(f"Exporting {name}", lambda: export_table(name))
        return name, outcome.result, outcome.status("exported"), outcome.error

    return create_local_dataframe(
        lake.spark,
        map_concurrently(lake.spark, export_and_report, lake.table_names(where)),
        _EXPORT_REPORT_SCHEMA,
    )
