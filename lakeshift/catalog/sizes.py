"""Compute table sizes from SQL Server's storage catalog for load ordering and capacity planning."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.catalog.relations import RELATION_KEY, is_user_object
from lakeshift.functions.numbers import PAGES_PER_MB, to_megabytes
from lakeshift.operators.joins import null_safe_join
from lakeshift.operators.lookup import Lookup
from lakeshift.operators.ordering import with_running_totals

# Objects up to this ID, and tables with this prefix, belong to SQL Server and its design tools.
_MAX_SYSTEM_OBJECT_ID = 255
_TOOL_TABLE_PREFIX = "dt"

_DATABASE_KEY = ["server_id", "table_catalog"]
_MB_PER_BLOCK = 1024


class StorageCatalog(NamedTuple):
    """SQL Server storage metadata, with the hierarchy table -> index -> partition -> allocation unit (pages)."""

    indexes: DataFrame
    partitions: DataFrame
    allocations: DataFrame


def compute_table_sizes(relations: DataFrame, catalog: StorageCatalog) -> DataFrame:
    """Compute total, used and unused MB per user table and distinct partition row count.

    Every index repeats its table's rows, so the row count is used as a grouping key and is never summed.
    """
    tables = relations.filter(
        (F.col("db_system") == "sqlserver")
        & (F.col("table_type") == "BASE TABLE")
        & ~F.col("is_shipped")
        & (F.col("object_no") > _MAX_SYSTEM_OBJECT_ID)
        & ~F.col("table_name").startswith(_TOOL_TABLE_PREFIX)
    )
    page_sums = [
        F.sum(col_name).alias(col_name) for col_name in ("total_pages", "used_pages")
    ]
    partition_pages = catalog.allocations.groupBy(
        F.col("container_id").alias("partition_id")
    ).agg(*page_sums)
    total_pages = F.col("total_pages")
    used_pages = F.col("used_pages")
    return (
        catalog.partitions.join(partition_pages, "partition_id")
        .join(catalog.indexes, ["relation_id", "index_no"], "left_semi")
        .groupBy("relation_id", "num_rows")
        .agg(*page_sums)
        .join(tables, "relation_id")
        .select(
            "relation_id",
            *RELATION_KEY,
            "num_rows",
            to_megabytes(total_pages, PAGES_PER_MB).alias("total_mb"),
            to_megabytes(used_pages, PAGES_PER_MB).alias("used_mb"),
            to_megabytes(total_pages - used_pages, PAGES_PER_MB).alias("unused_mb"),
        )
    )


def sort_tables_by_size(sizes: DataFrame) -> DataFrame:
    """Aggregate ``compute_table_sizes`` output to one row per table, sorted smallest first within each database."""
    tables = sizes.groupBy("relation_id", *RELATION_KEY).agg(
        F.sum("total_mb").cast("decimal(36,2)").alias("total_mb")
    )
    return tables.orderBy(*_DATABASE_KEY, "total_mb", "table_name", "relation_id")


def get_columns_with_table_sizes(
    relations: DataFrame, columns: DataFrame, catalog: StorageCatalog
) -> DataFrame:
    """Return the columns of non-empty user tables, with the table size and its ascending rank within the database."""
    column_names = columns.select(*RELATION_KEY, "column_name").distinct()
    sizes = (
        compute_table_sizes(relations.filter(is_user_object()), catalog)
        .filter(F.col("num_rows") != 0)
        .select(*RELATION_KEY, "num_rows", F.col("total_mb").alias("tot_mb"))
        .distinct()
    )
    tables_with_columns = null_safe_join(
        sizes, columns.select(*RELATION_KEY).distinct(), RELATION_KEY, "left_semi"
    )
    sizes = workspace.materialize(tables_with_columns)
    # Rank the sizes before the join fans them out to one row per column.
    distinct_sizes = sizes.select(*_DATABASE_KEY, "tot_mb").distinct()
    ranks = with_running_totals(
        distinct_sizes, _DATABASE_KEY, "tot_mb", {"size_rank": F.lit(1)}, _MB_PER_BLOCK
    )
    size_lookup = Lookup.of(
        null_safe_join(sizes, ranks, [*_DATABASE_KEY, "tot_mb"]), RELATION_KEY
    )
    return size_lookup.join(column_names).select(
        *RELATION_KEY,
        "column_name",
        F.lit("table").alias("relation_type"),
        "num_rows",
        "tot_mb",
        F.col("size_rank").cast("int"),
    )
