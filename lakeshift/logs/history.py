"""Report each table's commit history, growth and restorable versions."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.functions.dates import from_epoch_ms
from lakeshift.logs.actions import (
    FILE_KEY,
    TABLE_KEY,
    VERSION,
    VERSIONS_PER_BLOCK,
    parse_actions,
    materialize_actions,
    validate_logs,
)
from lakeshift.logs.listing import with_storage_status
from lakeshift.operators.ordering import with_running_totals, top_n_per_group


def get_commit_history(log_df: DataFrame) -> DataFrame:
    """Return one row per version, with its first ``commitInfo`` record and its added and removed file counts."""
    commit_info = F.struct(
        "committed_ms", "operation", "write_mode", "partition_by", "client_version"
    )
    versions_df = (
        parse_actions(log_df)
        .groupBy(*VERSION)
        .agg(
            F.min_by(
                commit_info, F.when(F.col("is_commit_info"), F.col("line_no"))
            ).alias("info"),
            F.count("added_path").alias("files_added"),
            F.count("removed_path").alias("files_removed"),
        )
    )
    return versions_df.select(
        *VERSION,
        from_epoch_ms(F.col("info.committed_ms")).alias("committed_at"),
        *(
            "info.operation",
            "info.write_mode",
            "info.partition_by",
            "info.client_version",
        ),
        *("files_added", "files_removed"),
    )


def get_latest_commits(log_df: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` versions of each table; ``recency`` is 1 for the newest."""
    commits_df = get_commit_history(log_df).select(
        *VERSION, "committed_at", "operation"
    )
    latest_df = top_n_per_group(
        commits_df, TABLE_KEY, [F.desc("commit_version")], count, "recency"
    )
    return latest_df.select(*VERSION, "recency", "committed_at", "operation")


def compute_version_growth(log_df: DataFrame) -> DataFrame:
    """Compute each version's live file count, live bytes and change in bytes from the previous version."""
    metrics = {"live_files": F.lit(1), "live_bytes": F.zeroifnull("size_bytes")}
    totals_df = _sum_over_live_files(
        log_df, _get_file_states(parse_actions(log_df), "size_bytes"), metrics
    )
    return totals_df.select(
        *VERSION, *metrics, F.col("live_bytes_change").alias("bytes_change")
    )


def check_restorable_versions(log_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Count the required and missing files for every version of each table with a valid log."""
    metrics = {
        "needed_files": F.lit(1),
        "missing_files": F.when(F.col("is_stored"), 0).otherwise(1),
    }
    actions_df = materialize_actions(log_df)
    totals_df = _sum_over_live_files(
        actions_df,
        with_storage_status(_get_file_states(actions_df), listing_df),
        metrics,
    )
    valid_tables_df = validate_logs(actions_df).filter(F.col("refusal").isNull())
    return totals_df.join(valid_tables_df, TABLE_KEY, "left_semi").select(
        *VERSION, *metrics, (F.col("missing_files") == 0).alias("restorable")
    )


def forecast_growth(
    log_df: DataFrame, forecast_date: date, min_points: int = 3
) -> DataFrame:
    """Forecast each table's cumulative bytes written, using linear regression over UTC days."""
    day_offset = F.datediff(
        from_epoch_ms(F.col("modified_ms")).cast("date"), F.lit(forecast_date)
    )
    daily_df = (
        parse_actions(log_df)
        .select(*TABLE_KEY, day_offset.alias("day"), "size_bytes")
        .filter((F.col("size_bytes") > 0) & F.col("day").isNotNull())
        .groupBy(*TABLE_KEY, "day")
        .agg(F.sum(F.col("size_bytes").cast("double")).alias("written"))
    )
    cumulative_df = daily_df.withColumn(
        "total", F.sum("written").over(Window.partitionBy(*TABLE_KEY).orderBy("day"))
    )
    # Days are offsets from the forecast date, so the regression intercept is the forecast.
    regression_df = cumulative_df.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("points"),
        F.regr_slope("total", "day").alias("bytes_per_day"),
        F.regr_intercept("total", "day").alias("forecast_bytes"),
    )
    return regression_df.filter(F.col("points") >= min_points)


def _get_file_states(actions_df: DataFrame, *columns: str) -> DataFrame:
    """Return each file's final state in every version that adds or removes it."""
    latest_values = [
        F.max_by(name, "line_no").alias(name) for name in ("is_add", *columns)
    ]
    return (
        actions_df.filter(F.col("file_path").isNotNull())
        .groupBy(*FILE_KEY, "commit_version")
        .agg(*latest_values)
    )


def _sum_over_live_files(
    log_df: DataFrame, states_df: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Sum per-file metrics over the live files at each version.

    Joining versions to their live files would be quadratic. Instead, each action contributes a delta
    to ``<metric>_change``, and the deltas are accumulated into running totals. The only window is
    partitioned by file, with one row for each version that adds or removes that file.
    """
    file_window = Window.partitionBy(*FILE_KEY).orderBy("commit_version")
    metrics_df = states_df.withColumns(
        {
            name: F.when(F.col("is_add"), expr).otherwise(0)
            for name, expr in metrics.items()
        }
    )
    deltas_df = metrics_df.select(
        *VERSION,
        *[
            (F.col(name) - F.lag(name, 1, 0).over(file_window)).alias(name)
            for name in metrics
        ],
    )
    changes_df = (
        deltas_df.unionByName(log_df.select(*VERSION), allowMissingColumns=True)
        .groupBy(*VERSION)
        .agg(*[F.zeroifnull(F.sum(name)).alias(f"{name}_change") for name in metrics])
    )
    totals = {name: F.col(f"{name}_change") for name in metrics}
    return with_running_totals(
        workspace.materialize(changes_df),
        TABLE_KEY,
        "commit_version",
        totals,
        VERSIONS_PER_BLOCK,
    )
