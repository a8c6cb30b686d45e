"""Run maintenance across a lake: vacuum and then compact each table."""

import logging
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.frames import create_local_dataframe
from lakeshift.lake.compaction import TARGET_FILE_BYTES, compact
from lakeshift.lake.lakehouse import TableFolder
from lakeshift.lake.table import LakeTable
from lakeshift.lake.vacuum import (
    DEFAULT_RETENTION,
    VacuumTotals,
    vacuum,
    summarize_vacuum,
)
from lakeshift.operators.joins import union_all
from lakeshift.plans.per_table import run_with_retry, map_concurrently

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    table_name string, step string, status string,
    num_rows bigint, oldest_version bigint, live_files bigint,
    deleted_files bigint, deleted_bytes bigint, left_files bigint, left_bytes bigint, error string
"""
_EXPIRED_SCHEMA = "table_name string, path string, size_bytes bigint, deleted boolean"
_HISTORY_SCHEMA = "table_name string, commit_version bigint, committed_at timestamp_ntz, operation string"


class MaintenanceResult(NamedTuple):
    """A ``report`` with one row per table and step, the ``expired`` files found by vacuum, and table ``history``."""

    report: DataFrame
    expired: DataFrame
    history: DataFrame


class TableState(NamedTuple):
    num_rows: int | None = None
    oldest_version: int | None = None
    live_files: int | None = None


def maintain_tables(
    lake: TableFolder,
    where: Column | None = None,
    retention: timedelta = DEFAULT_RETENTION,
    target_bytes: int = TARGET_FILE_BYTES,
) -> MaintenanceResult:
    """Vacuum and compact all tables, or those matching ``where``; see ``build_name_filter``.

    A step's status is ``ok``, ``failed``, or ``skipped`` for a read-only log-based table. A failed vacuum does not
    block the table's compaction, and a failure in one table does not affect the others.

    Vacuum only deletes files written by the current process. Its report row gives the file and byte counts of
    deleted and remaining expired files; ``expired`` lists those files.
    """
    names = lake.table_names(where)
    expired: dict[str, DataFrame] = {}
    histories: dict[str, DataFrame] = {}

    def run_step(name: str, step: str) -> tuple | None:
        table = lake.source(name)
        if not isinstance(table, LakeTable):
            return None
        totals = VacuumTotals()
        if step == "vacuum":
            expired[name] = vacuum(table, retention)
            if (totals := summarize_vacuum(expired[name])).left_files:
                logger.warning(
                    "%s keeps %d expired files of %d bytes from earlier runs",
                    name,
                    *totals[2:],
                )
        else:
            compact(table, target_bytes)
        histories[name] = table.history()
        return *get_table_state(table), *totals

    def maintain_table(name: str) -> list[tuple]:
        rows = []
        for step in ("vacuum", "compact"):
            outcome = run_with_retry(
                f"The {step} of {name}", partial(run_step, name, step)
            )
            metrics = outcome.result or (*TableState(), *VacuumTotals())
            rows.append((name, step, outcome.status("ok"), *metrics, outcome.error))
        return rows

    def union_table_results(
        dfs_by_table: dict[str, DataFrame], schema: str
    ) -> DataFrame:
        labeled_dfs = [
            df.withColumn("table_name", F.lit(name))
            for name, df in dfs_by_table.items()
        ]
        return union_all([create_local_dataframe(lake.spark, [], schema), *labeled_dfs])

    report = [
        row
        for rows in map_concurrently(lake.spark, maintain_table, names)
        for row in rows
    ]
    return MaintenanceResult(
        create_local_dataframe(lake.spark, report, _REPORT_SCHEMA),
        union_table_results(expired, _EXPIRED_SCHEMA),
        union_table_results(histories, _HISTORY_SCHEMA),
    )


def get_table_state(table: LakeTable) -> TableState:
    """Return the current row and file counts from storage, and the oldest version that is still readable."""
    current_files = table.files_of(table.ledger.get())
    num_rows = current_files.rows().count()
    return TableState(
        num_rows,
        next(filter(table.is_stored, table.ledger.versions())),
        current_files.num_files,
    )
