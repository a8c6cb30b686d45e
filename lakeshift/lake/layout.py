"""Table storage statistics per version, partition and file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.errors import VersionUnavailableError
from lakeshift.frames import create_local_dataframe
from lakeshift.functions.names import quote_identifier
from lakeshift.lake.file_set import relative_file_path
from lakeshift.lake.table import LakeTable
from lakeshift.operators.column_stats import compute_column_bounds
from lakeshift.operators.joins import union_all


def compute_version_statistics(
    table: LakeTable, aggregates: Sequence[Column] = (), limit: int | None = None
) -> DataFrame:
    """Compute ``num_rows`` and any extra aggregates for each version, or only the latest ``limit`` versions.

    Versions with missing data files have ``readable`` set to false and no statistics.
    """

    def aggregate_version(version: int) -> DataFrame:
        try:
            df = table.read(version)
        except VersionUnavailableError:
            return create_local_dataframe(
                table.spark,
                [(version, False)],
                "commit_version bigint, readable boolean",
            )
        version_columns = [
            F.lit(version).cast("bigint").alias("commit_version"),
            F.lit(True).alias("readable"),
        ]
        return df.agg(*version_columns, F.count("*").alias("num_rows"), *aggregates)

    return union_all(map(aggregate_version, table.ledger.versions()[::-1][:limit]))


def compute_partition_sizes(table: LakeTable, version: int | None = None) -> DataFrame:
    """Compute ``num_files`` and ``size_bytes`` per partition without opening any data files."""
    files = table.files_of(table.ledger.get(version))
    partitions = files.files().groupBy(
        [quote_identifier(name) for name in files.partition_by]
    )
    return partitions.agg(
        F.count("*").alias("num_files"), F.sum("_size").alias("size_bytes")
    )


def compute_file_statistics(
    table: LakeTable, columns: Sequence[str] = (), version: int | None = None
) -> DataFrame:
    """Compute per-file row counts, null counts and min/max values for the given columns (all by default).

    Many files with few rows indicate a need for compaction. Overlapping min/max ranges prevent data skipping
    for filters and upserts on that column.
    """
    files = table.files_of(table.ledger.get(version))
    stats_df = compute_column_bounds(
        files.located_rows(), columns or files.schema.names, by=["_file"]
    )
    return stats_df.select(
        relative_file_path(F.col("_file")).alias("file_path"), "*"
    ).drop("_file")
