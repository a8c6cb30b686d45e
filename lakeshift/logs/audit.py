"""Reconcile the file metadata in commit logs with the contents of the data files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.functions.names import column
from lakeshift.functions.text import any_of
from lakeshift.logs.actions import FILE_KEY, live_files, parse_actions
from lakeshift.logs.listing import with_storage_status
from lakeshift.logs.snapshots import data_columns
from lakeshift.operators.column_stats import compute_column_bounds
from lakeshift.operators.json_objects import json_field, with_json_object
from lakeshift.operators.lookup import Lookup, estimate_broadcast_size


def compute_missing_statistics(
    log_df: DataFrame, stored_rows_df: DataFrame
) -> DataFrame:
    """Compute row counts, null counts and min/max values for stored files that were never logged with statistics."""
    with_stats_df = (
        parse_actions(log_df)
        .filter(F.col("stats").isNotNull())
        .select(*FILE_KEY)
        .distinct()
    )
    missing_stats_df = (
        stored_rows_df.select(*FILE_KEY)
        .distinct()
        .join(with_stats_df, FILE_KEY, "left_anti")
    )
    rows_df = Lookup.of(missing_stats_df, FILE_KEY).join(stored_rows_df, "left_semi")
    return compute_column_bounds(
        rows_df, data_columns(rows_df), by=FILE_KEY
    ).withColumnRenamed("num_rows", "num_records")


def audit_live_files(
    log_df: DataFrame,
    listing_df: DataFrame,
    stored_rows_df: DataFrame,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Return one row per live file and ``problem``: missing, size, row_count, null_count or bounds.

    ``column_mapping`` maps each string column to check to its name in the logged statistics. A check
    passes if the log or the listing lacks the value to compare.
    """
    stats_exprs = {
        f"column_{index}": F.struct(
            F.count_if(column(name).isNull()).alias("nulls"),
            F.min(column(name)).alias("lowest"),
            F.max(column(name)).alias("highest"),
        )
        for index, name in enumerate(column_mapping)
    }
    live_df, metrics = workspace.materialize_with_metrics(
        live_files(parse_actions(log_df), "size_bytes", "stats"),
        estimate_broadcast_size(*FILE_KEY).alias("names"),
    )
    live_rows_df = Lookup.of_size(
        live_df.select(*FILE_KEY), FILE_KEY, metrics["names"]
    ).join(stored_rows_df, "left_semi")
    stats_df = live_rows_df.groupBy(*FILE_KEY).agg(
        F.count("*").alias("num_rows"),
        *[expr.alias(name) for name, expr in stats_exprs.items()],
    )
    files_df = with_json_object(
        with_storage_status(live_df.join(stats_df, FILE_KEY, "left"), listing_df),
        "logged",
        F.col("stats"),
    )

    get_logged_stat = partial(json_field, "logged")
    column_stats = [
        (F.col(alias), f'["{name}"]')
        for alias, name in zip(stats_exprs, column_mapping.values())
    ]
    checks = {
        "size": F.col("size_bytes") != F.col("stored_bytes"),
        "row_count": get_logged_stat("numRecords", "bigint")
        != F.zeroifnull("num_rows"),
        "null_count": any_of(
            get_logged_stat(f"nullCount{key}", "bigint")
            != F.zeroifnull(actual["nulls"])
            for actual, key in column_stats
        ),
        "bounds": any_of(
            (actual["lowest"] < get_logged_stat(f"minValues{key}", "string"))
            | (actual["highest"] > get_logged_stat(f"maxValues{key}", "string"))
            for actual, key in column_stats
        ),
    }
    mismatches = F.array(
        [F.when(failed, problem) for problem, failed in checks.items()]
    )
    problems = F.when(F.col("is_stored"), mismatches).otherwise(
        F.array(F.lit("missing"))
    )
    return files_df.select(*FILE_KEY, F.explode(problems).alias("problem")).filter(
        F.col("problem").isNotNull()
    )
