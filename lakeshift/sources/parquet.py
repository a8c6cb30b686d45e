"""Read plain, unversioned Parquet files and folders."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshift import storage
from lakeshift.functions.names import column


def read_parquet(
    spark: SparkSession, path: str | os.PathLike, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder as one table, ignoring marker files and ``_temporary`` folders.

    ``column=value`` subfolders become partition columns. Pass ``schema`` to set their types and positions;
    otherwise Spark infers the types and puts the columns last.
    """
    path = storage.escape_glob(os.fspath(path))
    if schema is None:
        return spark.read.parquet(path)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select([column(name) for name in schema.names])
    )


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]
