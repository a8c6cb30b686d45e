"""How much storage existing tables take, and what maintenance would free. Nothing is changed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions import paths
from lakeshift.functions.dates import to_epoch_ms, from_epoch_ms
from lakeshift.functions.numbers import BYTES_PER_MB, target_file_count, to_megabytes
from lakeshift.logs.actions import (
    FILE_KEY,
    LOG_FOLDER,
    TABLE_KEY,
    get_latest_file_actions,
    live_files,
    logged_row_count,
    parse_actions,
    materialize_actions,
)
from lakeshift.logs.listing import get_table_files
from lakeshift.logs.snapshots import (
    JobResult,
    build_accepted_tables_lookup,
    get_current_versions,
)
from lakeshift.operators.lookup import Lookup


def compute_table_sizes(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Live files, logged rows, and the stored MB that the current version does and does not use."""
    tables = Lookup.of(lines.select(*TABLE_KEY).distinct(), TABLE_KEY)
    live = live_files(parse_actions(lines), "stats").select(
        *FILE_KEY, logged_row_count().alias("num_records"), F.lit(True).alias("is_live")
    )
    stored = get_table_files(listing, tables).filter(
        ~F.col("file_path").startswith(f"{LOG_FOLDER}/")
    )
    files = live.join(stored, FILE_KEY, "full").unionByName(
        tables.rows, allowMissingColumns=True
    )
    is_live = F.col("is_live").isNotNull()

    def stored_mb(counts: Column) -> Column:
        size = F.when(counts, F.col("size_bytes").cast("decimal(20,0)"))
        return to_megabytes(F.zeroifnull(F.sum(size)), BYTES_PER_MB)

    all_counted = F.count_if(is_live) == F.count("num_records")
    return files.groupBy(*TABLE_KEY).agg(
        F.count_if(is_live).alias("live_files"),
        F.when(all_counted, F.zeroifnull(F.sum("num_records"))).alias("num_rows"),
        stored_mb(F.lit(True)).alias("total_mb"),
        stored_mb(is_live).alias("used_mb"),
        stored_mb(~is_live).alias("unused_mb"),
    )


def plan_vacuum(
    lines: DataFrame, listing: DataFrame, now: datetime, retention: timedelta
) -> JobResult:
    """The stored files that were removed, or never committed, before the retention period began.

    Tables with an unsound log are left out, since a missing commit may need any file. So are hidden
    files, and files whose age is unknown.
    """
    cutoff = to_epoch_ms(now - retention)
    actions = materialize_actions(lines, "deleted_ms")
    tables = get_current_versions(actions)
    stored = get_table_files(listing, build_accepted_tables_lookup(tables)).filter(
        ~paths.is_hidden(F.col("file_path"))
    )
    was_removed = ~F.col("is_add") & (F.col("deleted_ms") < cutoff)
    was_abandoned = F.col("is_add").isNull() & (
        F.col("modified_at") < from_epoch_ms(F.lit(cutoff))
    )
    reason = F.when(was_removed, "removed").when(was_abandoned, "untracked")
    deletable = (
        stored.join(get_latest_file_actions(actions, "deleted_ms"), FILE_KEY, "left")
        .select(*FILE_KEY, reason.alias("reason"), "size_bytes")
        .filter(F.col("reason").isNotNull())
    )
    return JobResult(deletable, tables)


def plan_compaction(lines: DataFrame, target_bytes: int) -> DataFrame:
    """The partition folders in which merging the files below the target size leaves fewer files."""
    small_size = F.when(F.col("size_bytes") < target_bytes, F.col("size_bytes"))
    return (
        live_files(parse_actions(lines), "size_bytes")
        .groupBy(*TABLE_KEY, paths.parent_folder(F.col("file_path")).alias("folder"))
        .agg(
            F.count("*").alias("live_files"),
            F.count(small_size).alias("small_files"),
            F.sum(small_size).alias("small_bytes"),
            target_file_count(F.sum(small_size), target_bytes).alias("target_files"),
        )
        .filter(F.col("small_files") > F.col("target_files"))
    )
