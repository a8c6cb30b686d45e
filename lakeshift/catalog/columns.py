"""List source columns, detect schema drift and map source column names to lake column names."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.catalog.relations import (
    RELATION_KEY,
    NAME_PARTS,
    is_user_object,
    normalize_table_type,
)
from lakeshift.functions.names import UniqueNameAllocator, clean_name, proper_case
from lakeshift.operators.lookup import Lookup

_TABLE_GROUP_KEY = ["db_system", "table_name"]
_COLUMN_ORDER = ["ordinal_position", "column_name"]
# Collisions are only resolved by appending suffixes, so two columns can collide only if their cleaned names share
# a stem (the name without numeric suffixes). Each stem can be processed independently, even in very wide tables.
_COLLISION_KEY = [*RELATION_KEY, "stem"]


def get_user_columns(columns: DataFrame, relations: DataFrame) -> DataFrame:
    """Return the distinct columns of all user relations, with their database system and relation type."""
    user_relations = relations.filter(is_user_object()).select(
        *RELATION_KEY,
        "db_system",
        normalize_table_type(F.col("table_type")).alias("relation_type")
    )
    metadata_cols = ["column_name", "ordinal_position", "data_type"]
    # Deduplicate both sides first so that duplicate names don't fan out the join.
    joined = Lookup.of(user_relations.distinct(), RELATION_KEY).join(
        columns.select(*RELATION_KEY, *metadata_cols).distinct()
    )
    return joined.select(
        "server_id", "db_system", *NAME_PARTS, "relation_type", *metadata_cols
    )


def detect_schema_drift(columns: DataFrame, relations: DataFrame) -> DataFrame:
    """Find columns that are missing or differ in type across same-named tables of a database system."""
    sources = relations.groupBy(*RELATION_KEY, "db_system").agg(
        F.min("relation_id").alias("source")
    )
    joined = Lookup.of(sources, RELATION_KEY).join(columns)
    column_key = [*_TABLE_GROUP_KEY, "column_name"]

    source_counts = joined.groupBy(*_TABLE_GROUP_KEY).agg(
        F.count_distinct("source").alias("sources")
    )
    presence_counts = joined.groupBy(*column_key).agg(
        F.count_distinct("source").alias("sources_with_column")
    )
    distinct_types = joined.select(*column_key, "data_type").distinct()
    types = distinct_types.groupBy(*column_key).agg(
        F.sort_array(F.collect_list("data_type")).alias("types")
    )
    return (
        presence_counts.join(types, column_key)
        .join(source_counts.filter(F.col("sources") > 1), _TABLE_GROUP_KEY)
        .filter(
            (F.col("sources_with_column") < F.col("sources")) | (F.size("types") > 1)
        )
        .select(
            *column_key,
            "sources",
            "sources_with_column",
            F.array_join("types", "|").alias("data_types")
        )
    )


def build_column_name_mapping(columns: DataFrame) -> DataFrame:
    """Map each source column to its target name in lower, upper and proper case.

    Uses the same rules as ``clean_column_names``. Name cleaning and collision resolution run in Python over Arrow
    batches, because Spark has no Unicode decomposition and each assigned name depends on those assigned before it.
    """
    cleaned = (
        columns.select(*RELATION_KEY, *_COLUMN_ORDER)
        .distinct()
        .withColumn("lower_name", F.arrow_udf(_clean_names, "string")("column_name"))
        .withColumn("stem", F.regexp_replace("lower_name", r"(?:_[0-9]++)++\z", ""))
    )
    ordered = cleaned.repartition(*_COLLISION_KEY).sortWithinPartitions(
        *_COLLISION_KEY, *_COLUMN_ORDER
    )
    resolved = ordered.mapInArrow(_resolve_name_collisions, ordered.schema).drop("stem")
    return resolved.withColumns(
        {
            "upper_name": F.upper("lower_name"),
            "proper_name": proper_case(F.col("lower_name")),
        }
    )


def _clean_names(names: pa.Array) -> pa.Array:
    encoded = names.dictionary_encode()
    return pa.array(map(clean_name, encoded.dictionary.to_pylist()), pa.string()).take(
        encoded.indices
    )


def _resolve_name_collisions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_key = None
    allocator = UniqueNameAllocator()
    for batch in batches:
        *key_columns, names = (
            batch[col_name].to_numpy(zero_copy_only=False).tolist()
            for col_name in [*_COLLISION_KEY, "lower_name"]
        )
        unique_names = []
        for collision_key, name in zip(zip(*key_columns), names):
            if collision_key != current_key:
                current_key = collision_key
                allocator = UniqueNameAllocator()
            unique_names.append(allocator.claim(name))
        field_index = batch.schema.get_field_index("lower_name")
        yield batch.set_column(
            field_index, "lower_name", pa.array(unique_names, batch["lower_name"].type)
        )
