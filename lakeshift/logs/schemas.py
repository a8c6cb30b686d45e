"""Extract table schemas and schema changes from commit logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.logs.actions import (
    TABLE_KEY,
    VERSION,
    VERSIONS_PER_BLOCK,
    get_latest_metadata,
    parse_actions,
)
from lakeshift.operators.columns import with_columns_evaluated_once
from lakeshift.operators.json_objects import json_field, with_json_object
from lakeshift.operators.ordering import with_lag


def build_column_catalog(log_df: DataFrame) -> DataFrame:
    """List the top-level columns in each table's current schema."""
    fields_df = _parse_schemas(log_df, TABLE_KEY).select(
        *TABLE_KEY, "partition_columns", F.posexplode("fields")
    )
    return fields_df.select(
        *TABLE_KEY,
        (F.col("pos") + 1).alias("ordinal_position"),
        *("col.column_name", "col.data_type", "col.is_nullable"),
        F.array_contains("partition_columns", F.col("col.column_name"))
        .eqNullSafe(True)
        .alias("is_partition"),
    )


def detect_schema_changes(log_df: DataFrame) -> DataFrame:
    """Compare each version's schema with the previous one to find added columns, dropped columns and type changes."""
    schemas_df = workspace.materialize(
        _parse_schemas(log_df, VERSION).select(*VERSION, "fields")
    )
    lagged_df = with_lag(
        schemas_df, TABLE_KEY, "commit_version", "fields", "before", VERSIONS_PER_BLOCK
    )
    changed_df = lagged_df.filter(F.col("before") != F.col("fields"))

    def find_field(fields_column: str) -> Column:
        position = F.array_position(
            F.col(f"{fields_column}.column_name"), F.col("column_name")
        )
        return F.get(fields_column, position.cast("int") - 1)

    column_names = F.array_union("before.column_name", "fields.column_name")
    old_field = find_field("before")
    new_field = find_field("fields")
    change_kind = (
        F.when(old_field.isNull(), "added")
        .when(new_field.isNull(), "dropped")
        .when(~old_field["data_type"].eqNullSafe(new_field["data_type"]), "retyped")
    )
    return (
        changed_df.withColumn("column_name", F.explode(F.array_compact(column_names)))
        .select(
            *VERSION,
            "column_name",
            change_kind.alias("change_kind"),
            old_field["data_type"].alias("old_type"),
            new_field["data_type"].alias("new_type"),
        )
        .filter(F.col("change_kind").isNotNull())
    )


def _parse_schemas(log_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``fields`` and ``partition_columns`` from the latest metadata per key, skipping unparseable schemas."""

    def normalize_field(field: Column) -> Column:
        # Complex types are JSON objects whose own "type" key holds the type name, such as array.
        complex_type = F.when(
            field["type"].startswith("{"), F.get_json_object(field["type"], "$.type")
        )
        return F.struct(
            field["name"].alias("column_name"),
            complex_type.otherwise(field["type"]).alias("data_type"),
            field["nullable"].alias("is_nullable"),
        )

    metadata_df = get_latest_metadata(
        parse_actions(log_df, "metaData"),
        "schema_string",
        "partition_columns",
        per=keys,
    )
    fields = json_field(
        "schema",
        "fields",
        "array<struct<name: string, type: string, nullable: boolean>>",
    )
    parsed_df = with_columns_evaluated_once(
        with_json_object(metadata_df, "schema", F.col("schema_string")),
        {"fields": fields},
    )
    valid_df = parsed_df.filter(F.col("fields").isNotNull())
    return valid_df.select(
        *keys,
        "partition_columns",
        F.transform("fields", normalize_field).alias("fields"),
    )
