"""Read catalog metadata from live databases into the DataFrames used by the catalog jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.catalog.relations import RELATION_KEY
from lakeshift.catalog.sizes import StorageCatalog
from lakeshift.frames import create_local_dataframe
from lakeshift.operators.joins import union_all
from lakeshift.sources.database import COLUMNS_SCHEMA, RELATIONS_SCHEMA, SourceDatabase
from lakeshift.sources.jdbc import JdbcDatabase

# The query and result schema for each SQL Server storage view.
_STORAGE_VIEWS = {
    "tables": (
        """SELECT t.object_id AS relation_id, s.name AS table_schema, t.name AS table_name,
                  t.object_id AS object_no, t.is_ms_shipped AS is_shipped
           FROM {database}sys.tables t LEFT JOIN {database}sys.schemas s ON s.schema_id = t.schema_id""",
        "relation_id bigint, table_schema string, table_name string, object_no int, is_shipped boolean",
    ),
    "indexes": (
        "SELECT object_id AS relation_id, index_id AS index_no FROM {database}sys.indexes",
        "relation_id bigint, index_no int",
    ),
    "partitions": (
        """SELECT p.partition_id, p.object_id AS relation_id, p.index_id AS index_no, p.rows AS num_rows
           FROM {database}sys.partitions p""",
        "partition_id bigint, relation_id bigint, index_no int, num_rows bigint",
    ),
    "allocations": (
        "SELECT container_id, total_pages, used_pages FROM {database}sys.allocation_units",
        "container_id bigint, total_pages bigint, used_pages bigint",
    ),
}


def discover_relations(servers: Mapping[int, SourceDatabase]) -> DataFrame:
    """Return the tables and views of all servers, tagged with ``server_id``."""
    return union_relation_catalogs(
        (database.system, _with_server_id(database.relations(), server_id))
        for server_id, database in servers.items()
    )


def discover_columns(servers: Mapping[int, SourceDatabase]) -> DataFrame:
    """Return the columns of all servers, tagged with ``server_id``."""
    return union_column_catalogs(
        _with_server_id(database.columns(), server_id)
        for server_id, database in servers.items()
    )


def union_relation_catalogs(catalogs: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Union relation catalogs from different systems into a common schema. Each must include ``server_id``.

    Columns are matched by name, case-insensitively. Missing columns are null (for example, MySQL has no catalogs).
    ``relation_id`` is a hash of the relation's fully qualified name.
    """
    tagged_catalogs = [
        df.withColumn("db_system", F.lit(system)) for system, df in catalogs
    ]
    relations = _union_to_schema(
        tagged_catalogs, f"{RELATIONS_SCHEMA}, db_system string"
    )
    return relations.select(
        F.xxhash64(F.to_json(F.struct(*RELATION_KEY))).alias("relation_id"), "*"
    )


def union_column_catalogs(catalogs: Iterable[DataFrame]) -> DataFrame:
    """Union column catalogs into a common schema, matching columns as in ``union_relation_catalogs``."""
    return _union_to_schema(list(catalogs), COLUMNS_SCHEMA)


def discover_storage(
    servers: Mapping[int, JdbcDatabase],
) -> tuple[DataFrame, StorageCatalog]:
    """Return the tables and storage catalog of all SQL Server databases, as input for ``compute_table_sizes``."""

    def read_storage_view(view: str, *id_cols: str) -> DataFrame:
        query, schema = _STORAGE_VIEWS[view]
        df = union_all(
            _with_server_id(
                database.read_catalog(query, f"table_catalog string, {schema}"),
                server_id,
            )
            for server_id, database in servers.items()
        )
        # SQL Server IDs are only unique within a database.
        return df.withColumns(
            {name: F.xxhash64("server_id", "table_catalog", name) for name in id_cols}
        )

    constant_cols = {"db_system": F.lit("sqlserver"), "table_type": F.lit("BASE TABLE")}
    return read_storage_view("tables", "relation_id").withColumns(
        constant_cols
    ), StorageCatalog(
        indexes=read_storage_view("indexes", "relation_id"),
        partitions=read_storage_view("partitions", "relation_id", "partition_id"),
        allocations=read_storage_view("allocations", "container_id"),
    )


def _union_to_schema(catalogs: list[DataFrame], schema: str) -> DataFrame:
    template = create_local_dataframe(
        catalogs[0].sparkSession, [], f"server_id bigint, {schema}"
    )
    combined = union_all(
        [template, *[df.toDF(*map(str.lower, df.columns)) for df in catalogs]]
    )
    return combined.select(
        [F.col(field.name).cast(field.dataType) for field in template.schema]
    )


def _with_server_id(df: DataFrame, server_id: int) -> DataFrame:
    return df.select(F.lit(server_id).cast("bigint").alias("server_id"), "*")
