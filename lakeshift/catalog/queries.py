"""Predefined reports over a folder of catalog extracts: ``db_relations``, ``db_columns`` and the storage tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeshift.catalog import columns, lineage, relations, sizes
from lakeshift.sources.parquet import read_dataset, read_datasets


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of user relations on all servers, with their relation type."""
    return columns.get_user_columns(
        *read_datasets(spark, data_dir, "db_columns", "db_relations")
    )


def catalog_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loadable relation with its source name and target path in the lake."""
    return relations.build_load_plan(read_dataset(spark, data_dir, "db_relations"))


def catalog_select_relations(
    spark: SparkSession,
    data_dir: str,
    database_name: str = "finance",
    relation_type: str = "TABLE",
    name_patterns: Sequence[str] = (" dim ", "order.lines", "(OLD)"),
) -> DataFrame:
    """Return the relations on all servers that match the given load filters."""
    enriched_relations = relations.enrich_relations(
        read_dataset(spark, data_dir, "db_relations")
    )
    return relations.filter_relations(
        enriched_relations, database_name, relation_type, name_patterns
    ).select(
        "relation_id",
        "server_id",
        "db_system",
        "database_name",
        "table_schema",
        "table_name",
        "relation_type",
    )


def catalog_target_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relations that would overwrite each other in the lake."""
    return relations.find_target_collisions(
        read_dataset(spark, data_dir, "db_relations")
    )


def catalog_clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every source column to a cleaned, collision-free lake column name."""
    return columns.build_column_name_mapping(
        read_dataset(spark, data_dir, "db_columns")
    )


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns whose schema drift prevents appending same-named tables to one lake table."""
    return columns.detect_schema_drift(
        *read_datasets(spark, data_dir, "db_columns", "db_relations")
    )


def catalog_view_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive dependencies of every view."""
    return lineage.build_view_lineage(read_dataset(spark, data_dir, "db_relations"))


def catalog_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and total, used and unused MB for every SQL Server user table."""
    return sizes.compute_table_sizes(
        read_dataset(spark, data_dir, "db_relations"),
        _read_storage_catalog(spark, data_dir),
    )


def catalog_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL Server user tables, sorted by ascending size within each database."""
    return sizes.sort_tables_by_size(catalog_table_sizes(spark, data_dir))


def catalog_sized_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of non-empty SQL Server user tables, ranked by table size."""
    datasets = read_datasets(spark, data_dir, "db_relations", "db_columns")
    return sizes.get_columns_with_table_sizes(
        *datasets, _read_storage_catalog(spark, data_dir)
    )


def _read_storage_catalog(spark: SparkSession, data_dir: str) -> sizes.StorageCatalog:
    return sizes.StorageCatalog(
        *read_datasets(spark, data_dir, "db_indexes", "db_partitions", "db_allocations")
    )
