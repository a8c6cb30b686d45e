"""Parse the JSON lines of commit logs into typed actions, and replay them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lakeshift import workspace
from lakeshift.functions.paths import percent_decode
from lakeshift.functions.text import contains_any
from lakeshift.operators.dedupe import latest_per_key
from lakeshift.operators.json_objects import (
    has_json_object,
    json_field,
    with_json_object,
)

TABLE_KEY = ["lake_id", "table_name"]
VERSION = [*TABLE_KEY, "commit_version"]
FILE_KEY = [*TABLE_KEY, "file_path"]
LOG_ORDER = ["commit_version", "line_no"]

LOG_FOLDER = "_delta_log"
SUPPORTED_READER_VERSION = 1
# Number of versions processed per task in ordered operations over a table's history.
VERSIONS_PER_BLOCK = 4096

# Log line schema: column name -> (JSON path, data type).
_ACTION_FIELDS = {
    "reader_version": ("protocol.minReaderVersion", "int"),
    "schema_string": ("metaData.schemaString", "string"),
    "partition_columns": ("metaData.partitionColumns", "array<string>"),
    "added_path": ("add.path", "string"),
    "partition_values": ("add.partitionValues", "map<string, string>"),
    "size_bytes": ("add.size", "bigint"),
    "modified_ms": ("add.modificationTime", "bigint"),
    "stats": ("add.stats", "string"),
    "removed_path": ("remove.path", "string"),
    "deleted_ms": ("remove.deletionTimestamp", "bigint"),
    "committed_ms": ("commitInfo.timestamp", "bigint"),
    "operation": ("commitInfo.operation", "string"),
    "write_mode": ("commitInfo.operationParameters.mode", "string"),
    "partition_by": ("commitInfo.operationParameters.partitionBy", "string"),
    "client_version": ("commitInfo.clientVersion", "string"),
}


def parse_actions(log_df: DataFrame, *action_types: str) -> DataFrame:
    """Parse each log line into a typed row. Lines that are not JSON objects get ``is_valid`` false and null fields.

    ``file_path`` is the decoded path of an add or remove action. Pass ``action_types``, such as ``"metaData"``,
    to filter out lines that cannot contain any of them before parsing.
    """
    if action_types:
        search_terms = [f'"{action_type}"' for action_type in action_types] + ["\\u00"]
        log_df = log_df.filter(contains_any(F.col("action_json"), search_terms))
    parsed_df = with_json_object(log_df, "action", F.col("action_json")).select(
        *VERSION,
        "line_no",
        "action",
        F.col("action").isNotNull().alias("is_valid"),
        has_json_object("action", "metaData").alias("is_metadata"),
        has_json_object("action", "commitInfo").alias("is_commit_info"),
        *[
            json_field("action", path, data_type).alias(name)
            for name, (path, data_type) in _ACTION_FIELDS.items()
        ],
    )
    return parsed_df.withColumns(
        {
            "file_path": percent_decode(F.coalesce("added_path", "removed_path")),
            "is_add": F.col("added_path").isNotNull(),
        }
    )


def materialize_actions(log_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Parse a log once and materialize the columns needed for validation and replay, plus ``columns``."""
    required_columns = [
        *VERSION,
        "line_no",
        "is_valid",
        "reader_version",
        "file_path",
        "is_add",
    ]
    return workspace.materialize(
        parse_actions(log_df).select(*required_columns, *columns)
    )


def partition_value(name: str) -> Column:
    """Extract one partition column's string value from a parsed add action."""
    return json_field("action", f'add.partitionValues["{name}"]', "string")


def typed_partition_values(fields: Iterable[StructField]) -> dict[str, Column]:
    """Cast each field's ``partition_values`` entry to its type. Missing, empty or invalid values become null."""
    raw_values = F.col("partition_values")
    return {
        field.name: F.nullif(raw_values[field.name], F.lit("")).try_cast(field.dataType)
        for field in fields
    }


def data_file_path(table_folder: Column) -> Column:
    """Resolve ``file_path`` against the table folder, aliased as ``source``. Absolute URIs are left unchanged."""
    path = F.col("file_path")
    is_uri = path.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:/")
    return (
        F.when(is_uri, path)
        .otherwise(F.concat_ws("/", table_folder, path))
        .alias("source")
    )


def logged_row_count() -> Column:
    """Extract the row count recorded in an add action's ``stats``."""
    return F.try_variant_get(F.try_parse_json("stats"), "$.numRecords", "bigint")


def get_latest_file_actions(actions_df: DataFrame, *columns: str) -> DataFrame:
    """Return each file's latest add or remove action, with its log position, ``is_add`` and the given columns."""
    file_actions_df = actions_df.filter(F.col("file_path").isNotNull()).select(
        *FILE_KEY, *LOG_ORDER, "is_add", *columns
    )
    return latest_per_key(file_actions_df, FILE_KEY, LOG_ORDER)


def live_files(actions_df: DataFrame, *columns: str) -> DataFrame:
    """Return the files whose latest action is an add, with its ``added_version`` and the given columns."""
    live_df = get_latest_file_actions(actions_df, *columns).filter("is_add")
    return live_df.drop("line_no", "is_add").withColumnRenamed(
        "commit_version", "added_version"
    )


def get_latest_metadata(
    actions_df: DataFrame, *columns: str, per: list[str] = TABLE_KEY
) -> DataFrame:
    """Return the given columns of the latest metadata action for each ``per`` key (table or version)."""
    metadata_df = actions_df.filter("is_metadata").select(*VERSION, "line_no", *columns)
    return latest_per_key(metadata_df, per, LOG_ORDER).select(*per, *columns)


def validate_logs(actions_df: DataFrame) -> DataFrame:
    """Validate each table's log. ``refusal`` holds the rejection reason, or null if the log can be replayed.

    A valid log has contiguous versions from 0, only well-formed JSON objects, and a supported reader version.
    """
    versions_df = actions_df.groupBy(*VERSION).agg(
        F.count_if(~F.col("is_valid")).alias("bad_lines"),
        F.max("reader_version").alias("reader_version"),
    )
    max_version = F.greatest(F.max("commit_version"), F.lit(-1))
    tables_df = versions_df.groupBy(*TABLE_KEY).agg(
        F.min("commit_version").alias("first_version"),
        F.max("commit_version").alias("last_version"),
        (max_version - F.count_if(F.col("commit_version") >= 0) + 1).alias(
            "missing_versions"
        ),
        F.sum("bad_lines").alias("bad_lines"),
        F.max("reader_version").alias("reader_version"),
    )
    return tables_df.withColumn(
        "refusal",
        F.when(
            (F.col("first_version") != 0) | (F.col("missing_versions") > 0),
            "versions are missing",
        )
        .when(F.col("bad_lines") > 0, "a log line is broken")
        .when(
            F.col("reader_version") > SUPPORTED_READER_VERSION,
            "a newer reader is needed",
        ),
    )
