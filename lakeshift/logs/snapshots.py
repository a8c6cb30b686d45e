"""Read many log-based tables at once, each at its current version, a given version or a timestamp."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.functions.dates import to_epoch_ms
from lakeshift.functions.names import quote_identifier
from lakeshift.logs.actions import (
    FILE_KEY,
    LOG_ORDER,
    TABLE_KEY,
    VERSION,
    live_files,
    partition_value,
    materialize_actions,
    validate_logs,
)
from lakeshift.operators.compare import differing_counts
from lakeshift.operators.dedupe import struct_of
from lakeshift.operators.joins import null_safe_join
from lakeshift.operators.lookup import Lookup
from lakeshift.operators.ordering import top_n_per_group


@dataclass(frozen=True)
class JobResult:
    """A job's output ``rows`` and the status of every table.

    ``tables`` holds the ``commit_version`` that was used and, for a rejected table, the reason in ``refusal``.
    """

    rows: DataFrame
    tables: DataFrame

    @property
    def refused(self) -> DataFrame:
        return self.tables.filter(F.col("refusal").isNotNull()).select(
            *TABLE_KEY, "refusal"
        )


def get_current_versions(actions: DataFrame) -> DataFrame:
    """Return each table's latest version and its log validation result."""
    return validate_logs(actions).select(
        *TABLE_KEY, F.col("last_version").alias("commit_version"), "refusal"
    )


def build_accepted_tables_lookup(
    tables: DataFrame, version_col: str = "commit_version"
) -> Lookup:
    """Build a lookup of the tables that were not rejected, with their versions."""
    versions = tables.filter(F.col("refusal").isNull()).select(
        *TABLE_KEY, F.col("commit_version").alias(version_col)
    )
    return Lookup.of(versions, TABLE_KEY)


def with_rejection_reasons(tables: DataFrame, reasons: DataFrame) -> DataFrame:
    """Reject the tables that have a ``reason`` and materialize the result. Existing rejections take precedence."""
    rejection_reason = F.coalesce("refusal", "reason").alias("refusal")
    return workspace.materialize(
        tables.join(reasons, TABLE_KEY, "left").select(*VERSION, rejection_reason)
    )


def read_current(
    log_lines: DataFrame, stored_rows: DataFrame, **partitions: str
) -> JobResult:
    """Read the rows in each valid table's live files.

    Partition values are stored only in the log. A keyword argument like ``month="Month"`` adds one as a string column.
    """
    actions = materialize_actions(
        log_lines,
        *[partition_value(key).alias(name) for name, key in partitions.items()],
    )
    tables = get_current_versions(actions)
    files = build_accepted_tables_lookup(tables).join(
        live_files(actions, *partitions).drop("added_version")
    )
    return JobResult(Lookup.of(files, FILE_KEY).join(stored_rows), tables)


def preview_current(
    log_lines: DataFrame, stored_rows: DataFrame, limit: int
) -> JobResult:
    """Return up to ``limit`` arbitrary current rows of each valid table, numbered by ``row_no``."""
    current = read_current(log_lines, stored_rows)
    return JobResult(
        top_n_per_group(current.rows, TABLE_KEY, ["file_path"], limit, "row_no"),
        current.tables,
    )


def read_at_version(
    log_lines: DataFrame, stored_rows: DataFrame, version: int
) -> JobResult:
    """Read each table as of ``version``. Later commits are ignored, even if they are invalid."""
    snapshot_actions = materialize_actions(
        log_lines.filter(F.col("commit_version").between(0, version))
    )
    unknown_version_reason = F.when(
        ~F.col("last_version").eqNullSafe(version), "the version is unknown"
    )
    tables = (
        log_lines.select(*TABLE_KEY)
        .distinct()
        .join(validate_logs(snapshot_actions), TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            F.lit(version).cast("bigint").alias("commit_version"),
            F.coalesce(unknown_version_reason, "refusal").alias("refusal"),
        )
    )
    return _read_complete_tables(tables, live_files(snapshot_actions), stored_rows)


def read_at_time(
    log_lines: DataFrame, stored_rows: DataFrame, timestamp: datetime
) -> JobResult:
    """Read each valid table at the latest version whose first commit record is at or before ``timestamp``."""
    actions = materialize_actions(log_lines, "is_commit_info", "committed_ms")
    versions = (
        actions.filter("is_commit_info")
        .groupBy(*VERSION)
        .agg(F.min_by("committed_ms", "line_no").alias("committed_ms"))
        .filter(F.col("committed_ms") <= to_epoch_ms(timestamp))
        .groupBy(*TABLE_KEY)
        .agg(F.max("commit_version").alias("chosen_version"))
    )
    no_version_reason = F.when(
        F.col("chosen_version").isNull(), "no version is that old"
    )
    tables = (
        validate_logs(actions)
        .join(versions, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            F.col("chosen_version").alias("commit_version"),
            F.coalesce("refusal", no_version_reason).alias("refusal"),
        )
    )
    snapshot_actions = (
        Lookup.of(versions, TABLE_KEY)
        .join(actions)
        .filter(F.col("commit_version") <= F.col("chosen_version"))
    )
    return _read_complete_tables(tables, live_files(snapshot_actions), stored_rows)


def get_latest_row_changes(log_lines: DataFrame, stored_rows: DataFrame) -> JobResult:
    """Return the rows whose occurrence count changed in each valid table's latest commit.

    Rows that only moved between files, as in a compaction, are excluded. Only the files that the commit added or
    removed are compared; unchanged files are scanned only to count other occurrences of the changed rows.
    """
    actions = materialize_actions(log_lines)
    tables = get_current_versions(actions)
    is_earlier = F.col("commit_version") < F.col("latest_version")
    files = workspace.materialize(
        build_accepted_tables_lookup(tables, "latest_version")
        .join(actions)
        .groupBy(*FILE_KEY, "latest_version")
        .agg(
            F.max_by("is_add", F.when(is_earlier, struct_of(LOG_ORDER)))
            .eqNullSafe(True)
            .alias("copies_before"),
            F.max_by("is_add", struct_of(LOG_ORDER)).alias("copies_after"),
        )
        .withColumnRenamed("latest_version", "commit_version")
    )

    def read_files(condition: Column) -> DataFrame:
        return Lookup.of_stored(files.filter(condition), FILE_KEY).join(stored_rows)

    key_cols = [*VERSION, *data_columns(stored_rows)]
    count_cols = ["copies_before", "copies_after"]
    was_live, is_live = map(F.col, count_cols)
    changes = Lookup.of(
        differing_counts(read_files(was_live != is_live), key_cols, *count_cols),
        key_cols,
    )
    unchanged = changes.join(read_files(was_live & is_live), "left_semi")
    unchanged = unchanged.groupBy(*map(quote_identifier, key_cols)).agg(
        F.count("*").alias("_kept")
    )
    totals = {name: F.col(name) + F.zeroifnull("_kept") for name in count_cols}
    return JobResult(
        null_safe_join(changes.rows, unchanged, key_cols, "left")
        .withColumns(totals)
        .drop("_kept"),
        tables,
    )


def data_columns(stored_rows: DataFrame) -> list[str]:
    return [name for name in stored_rows.columns if name not in FILE_KEY]


def _read_complete_tables(
    tables: DataFrame, files: DataFrame, stored_rows: DataFrame
) -> JobResult:
    """Read the accepted tables from ``files``, rejecting any table with missing data files."""
    files = workspace.materialize(files.select(*FILE_KEY))
    missing_files = files.join(
        stored_rows.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti"
    )
    reasons = missing_files.select(
        *TABLE_KEY, F.lit("data files are no longer stored").alias("reason")
    ).distinct()
    table_statuses = with_rejection_reasons(tables, reasons)
    accepted_files = build_accepted_tables_lookup(table_statuses).join(files)
    return JobResult(
        Lookup.of(accepted_files, FILE_KEY).join(stored_rows), table_statuses
    )
