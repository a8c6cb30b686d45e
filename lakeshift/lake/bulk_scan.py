"""List the current files of thousands of lake tables in one query plan, without opening each table individually."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.errors import UnreadableLogError, VersionUnavailableError
from lakeshift.functions.paths import percent_decode
from lakeshift.lake.file_set import LOAD_PREFIX, NULL_PARTITION
from lakeshift.lake.lakehouse import decode_table_name_column
from lakeshift.lake.ledger import RECORD_SCHEMA
from lakeshift.operators.dedupe import latest_per_key
from lakeshift.operators.lookup import Lookup
from lakeshift.sources.file_tree import list_files, with_contents

_TABLE_KEY = ["lake_id", "table_name"]
_LEDGER_RECORD_PATTERN = r"\A[^/]+/Tables/[^/]+/ledger/[0-9]{20}\.json\z"
_DATA_FILE_PATTERN = rf"\A[^/]+/Tables/[^/]+/data/{LOAD_PREFIX}([^/]+/)+[^_./][^/]*\z"


def list_current_files(spark: SparkSession, root: str) -> DataFrame:
    """List the current data files of every table in the lakes under ``root``, in the format ``read_rows`` expects.

    Each row includes ``lake_id``, ``table_name``, the table's ``partition_by`` and the file's ``partition_values``.
    Raises if any table has a corrupt latest ledger record or a missing data file.
    """
    parts = F.split("rel_path", "/")
    listing_df = list_files(spark, root).withColumns(
        {"lake_id": parts[0], "table_name": decode_table_name_column(F.get(parts, 2))}
    )
    records_df = listing_df.filter(
        F.col("rel_path").rlike(_LEDGER_RECORD_PATTERN)
    ).select(*_TABLE_KEY, "source")
    record = F.from_json(F.col("content").cast("string"), RECORD_SCHEMA).alias("record")
    latest_df = workspace.materialize(
        with_contents(latest_per_key(records_df, _TABLE_KEY, ["source"])).select(
            *_TABLE_KEY, record
        )
    )
    if corrupt_record := latest_df.filter(F.col("record.loads").isNull()).first():
        raise UnreadableLogError(
            f"The newest record of {corrupt_record.table_name} in lake {corrupt_record.lake_id} is damaged"
        )

    loads_df = latest_df.select(
        *_TABLE_KEY,
        "record.partition_by",
        F.explode("record.loads").alias("load", "num_files"),
    )
    superseded_df = latest_df.select(
        *_TABLE_KEY, F.explode("record.superseded").alias("file")
    )
    partition_folders = F.slice(parts, 6, F.size(parts) - 6)
    data_files_df = listing_df.filter(
        F.col("rel_path").rlike(_DATA_FILE_PATTERN)
    ).select(
        *_TABLE_KEY,
        *("source", "size_bytes"),
        parts[4].alias("load"),
        F.array_join(F.slice(parts, 5, F.size(parts)), "/").alias("file"),
        F.map_from_entries(
            F.transform(partition_folders, _parse_partition_folder)
        ).alias("partition_values"),
    )
    load_key = [*_TABLE_KEY, "load"]
    current_files_df = (
        Lookup.of_stored(loads_df, load_key)
        .join(data_files_df)
        .join(superseded_df, [*_TABLE_KEY, "file"], "left_anti")
    )
    file_counts_df = loads_df.join(
        current_files_df.groupBy(load_key).count(), load_key, "left"
    )
    if incomplete_load := file_counts_df.filter(
        F.zeroifnull("count") != F.col("num_files")
    ).first():
        raise VersionUnavailableError(
            f"Data files of {incomplete_load.table_name} in lake {incomplete_load.lake_id} were lost"
        )
    return current_files_df.select(
        *_TABLE_KEY, "partition_by", "partition_values", "source", "size_bytes"
    )


def _parse_partition_folder(folder: Column) -> Column:
    name, value = (F.substring_index(folder, "=", index) for index in (1, -1))
    return F.struct(
        percent_decode(name), percent_decode(F.nullif(value, F.lit(NULL_PARTITION)))
    )
