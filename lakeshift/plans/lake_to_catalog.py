"""Publish lake tables as catalog tables, so any SQL client of the cluster can query them."""

from datetime import date

from pyspark.sql import Column, DataFrame

from lakeshift import storage, workspace
from lakeshift.errors import TableExistsError
from lakeshift.frames import create_local_dataframe
from lakeshift.functions.names import clean_name, quote_identifier
from lakeshift.lake.lakehouse import Lake
from lakeshift.plans.per_table import (
    run_with_retry,
    require_unique_targets,
    map_concurrently,
)

_REPORT_SCHEMA = "table_name string, catalog_table string, status string, error string"


def dated_schema_name(run_date: date, prefix: str = "dbo") -> str:
    """Return the schema name for a daily snapshot, such as ``dbo_2024_07_01``."""
    return f"{prefix}_{run_date:%Y_%m_%d}"


def publish_to_catalog(
    lake: Lake, schema: str, where: Column | None = None, location: str | None = None
) -> DataFrame:
    """Copy the current snapshot of each selected table into a schema, replacing tables of the same name.

    Each copy is written to a new folder under ``location`` (by default the lake's ``Catalog/<schema>``) before
    the catalog is updated, so a failed write leaves the existing table intact. Only external tables are
    replaced, and their data files are retained.
    """
    spark = lake.spark
    location = storage.qualify_path(spark, location or lake.path(f"Catalog/{schema}"))
    targets = {name: clean_name(name) for name in lake.table_names(where)}
    require_unique_targets(targets.items())
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION :location",
        {"location": location},
    )

    def publish_table(name: str) -> str:
        catalog_table = f"{quote_identifier(schema)}.{quote_identifier(targets[name])}"
        if (
            spark.catalog.tableExists(catalog_table)
            and spark.catalog.getTable(catalog_table).tableType != "EXTERNAL"
        ):
            raise TableExistsError(
                f"{catalog_table} is no external table, so dropping it could delete data"
            )
        df = lake.source(name).read()
        folder = workspace.allocate_folder(location, f"{targets[name]}-")
        df.write.parquet(folder)
        spark.sql(f"DROP TABLE IF EXISTS {catalog_table}")
        spark.catalog.createTable(
            catalog_table, storage.escape_glob(folder), "parquet", df.schema
        )
        return folder

    def publish_and_report(name: str) -> tuple:
        outcome = run_with_retry(f"Recreating {name}", lambda: publish_table(name))
        return (
            name,
            f"{schema}.{targets[name]}",
            outcome.status("published"),
            outcome.error,
        )

    return create_local_dataframe(
        spark, map_concurrently(spark, publish_and_report, targets), _REPORT_SCHEMA
    )
