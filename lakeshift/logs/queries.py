"""Predefined reports over a directory containing the ``lake_log``, ``lake_listing`` and ``lake_rows`` datasets."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift import workspace
from lakeshift.deals.model import DEAL_COLUMNS, RAW_COLUMN_NAMES
from lakeshift.functions.dates import from_epoch_ms
from lakeshift.lake.bulk_scan import list_current_files
from lakeshift.lake.compaction import TARGET_FILE_BYTES
from lakeshift.lake.vacuum import DEFAULT_RETENTION
from lakeshift.logs import audit, history, listing, schemas, snapshots, storage_use
from lakeshift.logs.actions import (
    TABLE_KEY,
    VERSION,
    live_files,
    logged_row_count,
    parse_actions,
    typed_partition_values,
    validate_logs,
)
from lakeshift.operators.column_stats import (
    estimate_distinct_counts,
    sketch_text_columns,
)
from lakeshift.plans.import_tables import import_tables
from lakeshift.sources.parquet import read_dataset, read_datasets
from lakeshift.sources.parquet_files import read_rows

logger = logging.getLogger(__name__)


def lake_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's log is complete, is well-formed and uses a supported reader protocol."""
    validation_df = validate_logs(
        parse_actions(read_dataset(spark, data_dir, "lake_log"))
    )
    return validation_df.withColumn("readable", F.col("refusal").isNull()).drop(
        "refusal"
    )


def lake_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files in each table's current version, with metadata from their latest add action."""
    actions_df = parse_actions(read_dataset(spark, data_dir, "lake_log"))
    metadata = {
        "modified_at": from_epoch_ms(F.col("modified_ms")),
        "num_records": logged_row_count(),
    }
    return (
        live_files(actions_df, "size_bytes", "modified_ms", "stats")
        .withColumns(metadata)
        .drop("modified_ms", "stats")
    )


def lake_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows of every table with a valid log, each with its file's month partition value."""
    snapshot = snapshots.read_current(
        *read_datasets(spark, data_dir, "lake_log", "lake_rows"),
        partition_month="Month"
    )
    return report_rejected_tables(snapshot).select(
        *VERSION, "partition_month", *DEAL_COLUMNS
    )


def lake_rows_at_version(
    spark: SparkSession, data_dir: str, version: int = 2
) -> DataFrame:
    """Return the rows as of ``version`` for every table whose snapshot is still fully readable."""
    snapshot = snapshots.read_at_version(
        *read_datasets(spark, data_dir, "lake_log", "lake_rows"), version
    )
    return report_rejected_tables(snapshot).select(*TABLE_KEY, *DEAL_COLUMNS)


def lake_rows_at_time(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2024, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the rows as of ``instant`` for every table whose snapshot is still fully readable."""
    snapshot = snapshots.read_at_time(
        *read_datasets(spark, data_dir, "lake_log", "lake_rows"), instant
    )
    return report_rejected_tables(snapshot).select(*VERSION, *DEAL_COLUMNS)


def lake_table_previews(
    spark: SparkSession, data_dir: str, rows_per_table: int = 10
) -> DataFrame:
    """Preview up to ``rows_per_table`` current rows of every table with a valid log."""
    previews = snapshots.preview_current(
        *read_datasets(spark, data_dir, "lake_log", "lake_rows"), rows_per_table
    )
    return previews.rows.select(*TABLE_KEY, "row_no", *DEAL_COLUMNS)


def lake_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted or deleted by the latest commit of each table with a valid log."""
    return snapshots.get_latest_row_changes(
        *read_datasets(spark, data_dir, "lake_log", "lake_rows")
    ).rows


def lake_summarize_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's current rows: null counts, min/max values and approximate distinct counts per column."""
    current_df = snapshots.read_current(
        *read_datasets(spark, data_dir, "lake_log", "lake_rows")
    ).rows
    return estimate_distinct_counts(
        sketch_text_columns(current_df, DEAL_COLUMNS, by=TABLE_KEY)
    )


def lake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table's commits with their timestamp, operation, parameters and file counts."""
    return history.get_commit_history(read_dataset(spark, data_dir, "lake_log"))


def lake_latest_commits(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the latest ``count`` commits of every table."""
    return history.get_latest_commits(read_dataset(spark, data_dir, "lake_log"), count)


def lake_version_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's live file count and size at every version."""
    return history.compute_version_growth(read_dataset(spark, data_dir, "lake_log"))


def lake_growth_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2024, 7, 31)
) -> DataFrame:
    """Estimate each table's daily write rate and forecast its cumulative bytes written by ``day``."""
    return history.forecast_growth(read_dataset(spark, data_dir, "lake_log"), day)


def lake_restorable_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each table with a valid log, report which versions are still restorable after vacuums and lost uploads."""
    return history.check_restorable_versions(
        *read_datasets(spark, data_dir, "lake_log", "lake_listing")
    )


def lake_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current columns of every table."""
    return schemas.build_column_catalog(read_dataset(spark, data_dir, "lake_log"))


def lake_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added columns, dropped columns and data type changes by version."""
    return schemas.detect_schema_changes(read_dataset(spark, data_dir, "lake_log"))


def lake_list_tables(
    spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = ("fact", "dim")
) -> DataFrame:
    """List the tables in every lake, flagging names that match the keywords."""
    return listing.find_tables(read_dataset(spark, data_dir, "lake_listing"), keywords)


def lake_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files under every lake's ``Files`` folder."""
    return listing.build_file_inventory(read_dataset(spark, data_dir, "lake_listing"))


def lake_folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each folder's recursive file count and size, for planning exports or deletions."""
    return listing.compute_folder_sizes(read_dataset(spark, data_dir, "lake_listing"))


def lake_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's row count and its used, unused and total storage."""
    return storage_use.compute_table_sizes(
        *read_datasets(spark, data_dir, "lake_log", "lake_listing")
    )


def lake_vacuum_plan(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2024, 7, 1, tzinfo=UTC)
) -> DataFrame:
    """List the files eligible for vacuum under the default retention period."""
    log_df, listing_df = read_datasets(spark, data_dir, "lake_log", "lake_listing")
    return report_rejected_tables(
        storage_use.plan_vacuum(log_df, listing_df, now, DEFAULT_RETENTION)
    )


def lake_compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions where compaction would reduce the file count."""
    return storage_use.plan_compaction(
        read_dataset(spark, data_dir, "lake_log"), TARGET_FILE_BYTES
    )


def lake_file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for stored files that have none in the log."""
    return audit.compute_missing_statistics(
        *read_datasets(spark, data_dir, "lake_log", "lake_rows")
    )


def lake_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live files that are missing from storage or do not match their log entry."""
    inputs = read_datasets(spark, data_dir, "lake_log", "lake_listing", "lake_rows")
    return audit.audit_live_files(*inputs, RAW_COLUMN_NAMES)


def import_logged_tables(
    spark: SparkSession, data_dir: str, target_root: str | None = None
) -> DataFrame:
    """Copy every fully readable table into new lakes as ``local_<name>``, and return a per-table report."""
    inputs = read_datasets(spark, data_dir, "lake_log", "lake_listing", "lake_rows")
    report_df = import_tables(
        *inputs,
        target_root or workspace.allocate_output_folder(spark, "imported-lakes"),
        "local_"
    )
    return report_rejected_tables(
        snapshots.JobResult(
            report_df.drop("reason"), report_df.withColumnRenamed("reason", "refusal")
        )
    )


def imported_rows(
    spark: SparkSession,
    data_dir: str,
    partitions: str = "Year int, Month tinyint, Desk string",
) -> DataFrame:
    """Import all fully readable tables, preserving their partitioning, and read the copies back in one scan.

    Each row includes the ``partitions`` columns, which are null where a copy has no such partition column.
    """
    root = workspace.allocate_output_folder(spark, "imported-lakes")
    partition_schema = StructType.fromDDL(partitions)
    import_logged_tables(spark, data_dir, root)
    files_df = list_current_files(spark, root)
    source_df = read_dataset(spark, data_dir, "lake_rows")
    metadata = {
        "lake_id": F.col("lake_id").cast(source_df.schema["lake_id"].dataType),
        "target_name": F.col("table_name"),
        "partition_columns": F.concat_ws(",", "partition_by"),
        **{
            name.lower(): value
            for name, value in typed_partition_values(partition_schema).items()
        },
    }
    schema = StructType(
        [
            *files_df.withColumns(metadata).select(*metadata).schema,
            *source_df.select(DEAL_COLUMNS).schema,
        ]
    )
    return read_rows(files_df, schema, metadata)


def report_rejected_tables(result: snapshots.JobResult) -> DataFrame:
    """Write the list of rejected tables so that none is dropped silently, and return the result rows."""
    folder = workspace.allocate_output_folder(
        result.rows.sparkSession, "refused-tables"
    )
    result.refused.write.json(folder)
    logger.info("Tables that were left out, and why, are listed in %s", folder)
    return result.rows
