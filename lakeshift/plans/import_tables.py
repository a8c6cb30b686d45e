"""Bulk import log-based tables into new lakes, preserving each table's partitioning.

The number of Spark jobs does not depend on the number of tables. A single write stages the rows of all
partitions, then tasks move the staged files to their target partitions and commit the tables in parallel.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeshift import storage, workspace
from lakeshift.functions.dates import to_epoch_ms
from lakeshift.lake.file_set import LOAD_PREFIX, format_partition_folders
from lakeshift.lake.lakehouse import encode_table_name
from lakeshift.lake.ledger import Commit, Ledger
from lakeshift.lake.table import utc_now
from lakeshift.logs.actions import (
    FILE_KEY,
    TABLE_KEY,
    get_latest_metadata,
    live_files,
    materialize_actions,
    validate_logs,
)
from lakeshift.logs.listing import with_storage_status
from lakeshift.operators.lookup import Lookup
from lakeshift.sources.file_tree import spread
from lakeshift.sources.parquet_groups import write_groups

# Supported partition column types in a log. Any other type is treated as string.
_PARTITION_TYPE_PATTERN = (
    r"\A(string|binary|boolean|byte|short|integer|long|float|double|date|timestamp|timestamp_ntz"
    r"|decimal\([0-9]{1,2}, ?[0-9]{1,2}\))\z"
)
_TARGET_COLUMNS = [*TABLE_KEY, "target_name", "partition_fields"]


def import_tables(
    lines: DataFrame,
    listing: DataFrame,
    stored_rows: DataFrame,
    target_root: str,
    name_prefix: str = "",
) -> DataFrame:
    """Copy each table's current snapshot to the lake ``<target_root>/<lake_id>`` as a new table version.

    The target keeps the source's partition columns, with the types declared in the log. Missing, empty or
    uncastable partition values become null. A table is ``refused`` if its log is invalid, and ``incomplete`` if a
    live file is missing from storage; in both cases nothing is written and the report gives the ``reason``.
    """
    spark = lines.sparkSession
    target_root = storage.qualify_path(spark, target_root)
    storage.make_folder(target_root)
    actions = materialize_actions(
        lines, "is_metadata", "schema_string", "partition_columns", "partition_values"
    )
    files = workspace.materialize(
        live_files(actions, "partition_values").drop("added_version")
    )
    tables, metrics = workspace.materialize_with_metrics(
        _validate_imports(actions, with_storage_status(files, listing), name_prefix),
        F.array_distinct(
            F.flatten(F.collect_set(F.array_distinct("partition_fields.type")))
        ).alias("types"),
    )
    valid_tables = tables.filter(F.col("status") == "copied").select(*_TARGET_COLUMNS)
    file_partitions = (
        Lookup.of_stored(valid_tables, TABLE_KEY)
        .join(files)
        .withColumn("values", _partition_values_as_text(metrics["types"]))
    )
    file_partitions = workspace.materialize(
        file_partitions.withColumn(
            "_place", F.sha2(F.to_json(F.struct(*TABLE_KEY, "values")), 224)
        )
    )
    rows = (
        Lookup.of_stored(file_partitions.select(*FILE_KEY, "_place"), FILE_KEY)
        .join(stored_rows)
        .drop(*FILE_KEY)
    )

    with workspace.staging_folder(target_root) as staging:
        staged_files = write_groups(rows, "_place", staging)
        load = LOAD_PREFIX + staging.rpartition("-")[2]
        partitions = spread(
            staged_files.join(
                file_partitions.select(*_TARGET_COLUMNS, "values", "_place").distinct(),
                "_place",
            ),
            "source",
        )
        row_count_schema = StructType(
            [
                *valid_tables.select(TABLE_KEY).schema,
                *StructType.fromDDL("num_rows bigint"),
            ]
        )
        moved_files = partitions.mapInArrow(
            partial(_move_partitions, target_root, load), row_count_schema
        )
        totals = [F.count("*").alias("num_files"), F.sum("num_rows").alias("num_rows")]
        loads = workspace.materialize(
            valid_tables.join(
                moved_files.groupBy(*TABLE_KEY).agg(*totals), TABLE_KEY, "left"
            ).fillna(0)
        )
        commit = partial(
            _commit_tables,
            target_root,
            load,
            rows.drop("_place").schema,
            to_epoch_ms(utc_now()),
        )
        spread(loads, *TABLE_KEY).mapInArrow(commit, "tables bigint").write.format(
            "noop"
        ).mode("append").save()

    partition_columns = F.when(
        F.col("status") == "copied", F.concat_ws(",", "partition_fields.name")
    )
    return tables.join(loads.select(*TABLE_KEY, "num_rows"), TABLE_KEY, "left").select(
        *TABLE_KEY,
        *("target_name", "source_version", "status", "num_rows"),
        partition_columns.alias("partition_columns"),
        "reason",
    )


def _validate_imports(
    actions: DataFrame, files: DataFrame, name_prefix: str
) -> DataFrame:
    storage_state = files.groupBy(*TABLE_KEY).agg(
        F.bool_and("is_stored").alias("is_stored")
    )
    status = (
        F.when(F.col("refusal").isNotNull(), "refused")
        .when(~F.col("is_stored"), "incomplete")
        .otherwise("copied")
    )
    return (
        validate_logs(actions)
        .join(storage_state, TABLE_KEY, "left")
        .join(
            get_latest_metadata(actions, "schema_string", "partition_columns"),
            TABLE_KEY,
            "left",
        )
        .select(
            *TABLE_KEY,
            F.concat(F.lit(name_prefix), "table_name").alias("target_name"),
            F.col("last_version").alias("source_version"),
            status.alias("status"),
            F.coalesce(
                "refusal",
                F.when(~F.col("is_stored"), "data files are no longer stored"),
            ).alias("reason"),
            _partition_fields().alias("partition_fields"),
        )
    )


def _partition_fields() -> Column:
    """Return the ``name`` and ``type`` of each partition column, in order."""
    fields = F.from_json(
        "schema_string", "fields array<struct<name string, type string>>"
    )["fields"]

    def resolve_field(name: Column) -> Column:
        declared_type = F.get(F.filter(fields, lambda field: field["name"] == name), 0)[
            "type"
        ]
        resolved_type = F.when(
            declared_type.rlike(_PARTITION_TYPE_PATTERN), declared_type
        ).otherwise("string")
        return F.struct(name.alias("name"), resolved_type.alias("type"))

    return F.transform(
        F.array_distinct(F.array_compact(F.coalesce("partition_columns", F.array()))),
        resolve_field,
    )


def _partition_values_as_text(types: list[str]) -> Column:
    """Return a file's partition values, normalized to Spark's string representation of each field's type."""

    def normalize_value(field: Column) -> Column:
        raw_value = F.nullif(
            F.try_element_at("partition_values", field["name"]), F.lit("")
        )
        casts = [
            F.when(field["type"] == name, raw_value.try_cast(name).cast("string"))
            for name in {"string", *types}
        ]
        return F.coalesce(*casts)

    return F.transform("partition_fields", normalize_value)


def _get_target_ledger(target_root: str, table: dict) -> Ledger:
    return Ledger(
        f"{target_root}/{table['lake_id']}/Tables/{encode_table_name(table['target_name'])}"
    )


def _move_partitions(
    target_root: str, load: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move each staged file to its target partition and count its rows there. Idempotent across task retries."""
    for batch in batches:
        row_counts = []
        for file in batch.to_pylist():
            names = [field["name"] for field in file["partition_fields"]]
            source = file["source"]
            folders = format_partition_folders(zip(names, file["values"]))
            target = "/".join(
                [
                    _get_target_ledger(target_root, file).data_folder,
                    load,
                    *folders,
                    source.rpartition("/")[2],
                ]
            )
            if storage.exists(source):
                storage.move(source, target)
            row_counts.append(storage.parquet_row_count(target))
        yield batch.select(TABLE_KEY).append_column(
            "num_rows", pa.array(row_counts, pa.int64())
        )


def _commit_tables(
    target_root: str,
    load: str,
    stored: StructType,
    now_ms: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Commit a new version of each table, unless a previous task attempt already committed it."""
    for batch in batches:
        for table in batch.to_pylist():
            partition_schema = StructType(
                [StructField.fromJson(field) for field in table["partition_fields"]]
            )
            partition_names = {name.lower() for name in partition_schema.names}
            schema = StructType(
                [
                    *(
                        field
                        for field in stored
                        if field.name.lower() not in partition_names
                    ),
                    *partition_schema,
                ]
            )
            ledger = _get_target_ledger(target_root, table)
            latest_commit = ledger.latest()
            if latest_commit is None or load not in latest_commit.loads:
                commit_fields = (
                    schema.toNullable().json(),
                    partition_schema.names,
                    {load: table["num_files"]},
                )
                commit = Commit(
                    0,
                    now_ms,
                    "IMPORT",
                    "Overwrite",
                    *commit_fields,
                    added_rows=table["num_rows"],
                )
                ledger.add(commit.following(latest_commit))
        yield pa.record_batch({"tables": [batch.num_rows]})
