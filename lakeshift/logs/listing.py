"""Derive a lake's table, file and folder metadata from a recursive storage listing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions import paths
from lakeshift.functions.text import contains_any, starts_with_any
from lakeshift.logs.actions import LOG_FOLDER, TABLE_KEY, VERSION
from lakeshift.operators.lookup import Lookup

ITEM_KEY = ["lake_id", "item_path"]

_LOG_FILE_PATTERN = rf"(?s)\ATables/(.+)/{LOG_FOLDER}/([0-9]{{20}})\.json\z"


def get_listed_files(listing_df: DataFrame, root_folder: str) -> DataFrame:
    """Return the files under ``Tables`` or ``Files``, deduplicated because a listing may repeat entries."""
    return listing_df.filter(
        ~F.col("is_directory") & F.col("item_path").startswith(f"{root_folder}/")
    ).distinct()


def with_storage_status(files_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add ``is_stored`` and ``stored_bytes`` to the files referenced by a log."""
    stored_df = get_listed_files(listing_df.drop("modified_at"), "Tables").select(
        *ITEM_KEY,
        F.lit(True).alias("is_stored"),
        F.col("size_bytes").alias("stored_bytes"),
    )
    keyed_df = files_df.withColumn(
        "item_path", F.concat_ws("/", F.lit("Tables"), "table_name", "file_path")
    )
    return (
        keyed_df.join(stored_df, ITEM_KEY, "left")
        .drop("item_path")
        .fillna({"is_stored": False})
    )


def get_table_files(listing_df: DataFrame, table_lookup: Lookup) -> DataFrame:
    """Return all files stored under the given tables, with ``file_path`` relative to the table folder."""
    rel_path = paths.relative_to(F.col("item_path"), F.lit("Tables"))
    # Schema-qualified tables have names like dbo/orders, so every ancestor folder is a candidate table name.
    folder = F.explode(paths.ancestor_folders(rel_path))
    candidates_df = get_listed_files(listing_df, "Tables").withColumn(
        "table_name", folder
    )
    return table_lookup.join(candidates_df, "left_semi").select(
        *TABLE_KEY,
        paths.relative_to(rel_path, F.col("table_name")).alias("file_path"),
        "size_bytes",
        "modified_at",
    )


def get_log_files(listing_df: DataFrame) -> DataFrame:
    """Return the listed commit log files with their ``table_name``, ``commit_version`` and ``size_bytes``."""
    name, version = (
        F.regexp_extract("item_path", _LOG_FILE_PATTERN, group) for group in (1, 2)
    )
    return (
        listing_df.filter(
            ~F.col("is_directory") & F.col("item_path").contains(LOG_FOLDER)
        )
        .select(
            *ITEM_KEY,
            "size_bytes",
            name.alias("table_name"),
            version.try_cast("bigint").alias("commit_version"),
        )
        .filter(F.col("commit_version").isNotNull())
    )


def find_tables(listing_df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Find the folders directly under ``Tables`` that have a commit log, and flag keyword matches."""
    versions_df = (
        get_log_files(listing_df)
        .filter(~F.col("table_name").contains("/"))
        .select(*VERSION)
        .distinct()
    )
    return versions_df.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("log_files"),
        F.max("commit_version").alias("latest_version"),
        contains_any(F.col("table_name"), keywords).alias("contains_keyword"),
        starts_with_any(F.col("table_name"), keywords).alias("starts_with_keyword"),
    )


def build_file_inventory(listing_df: DataFrame) -> DataFrame:
    """List each file under ``Files`` with its folder, name, size and modification time."""
    rel_path = paths.relative_to(F.col("item_path"), F.lit("Files"))
    return get_listed_files(listing_df, "Files").select(
        "lake_id",
        rel_path.alias("rel_path"),
        paths.parent_folder(rel_path).alias("folder"),
        paths.file_name(rel_path).alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def compute_folder_sizes(listing_df: DataFrame) -> DataFrame:
    """Compute each folder's file count, total bytes and latest modification time, including subfolders.

    Files are pre-aggregated by parent folder, so only one row per folder is exploded to its ancestors.
    """
    is_file = ~F.col("is_directory")
    path = F.col("item_path")
    folder_totals_df = (
        listing_df.distinct()
        .groupBy(
            "lake_id",
            F.when(is_file, paths.parent_folder(path)).otherwise(path).alias("folder"),
        )
        .agg(
            F.count_if(is_file).alias("num_files"),
            F.sum(F.when(is_file, F.col("size_bytes"))).alias("total_bytes"),
            F.max(F.when(is_file, F.col("modified_at"))).alias("last_modified"),
        )
    )
    folder_and_ancestors = paths.ancestor_folders(F.concat("folder", F.lit("/")))
    return (
        folder_totals_df.withColumn("folder_path", F.explode(folder_and_ancestors))
        .filter(F.col("folder_path") != "")
        .groupBy("lake_id", "folder_path")
        .agg(
            paths.path_depth(F.col("folder_path")).alias("depth"),
            F.sum("num_files").alias("num_files"),
            F.zeroifnull(F.sum("total_bytes")).alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )
