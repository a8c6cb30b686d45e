"""Strict JSON object parsing. Each row is parsed once, regardless of how many fields are read."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.operators.columns import with_columns_evaluated_once

# Random so that it cannot occur in the input. If it is the second array element, it is therefore also the last.
_END_SENTINEL = uuid.uuid4().hex


def with_json_object(df: DataFrame, name: str, json_text: Column) -> DataFrame:
    """Add a parsed column for use with ``json_field``. It is null unless the input is exactly one JSON object.

    Spark's parsers stop after the first value. To detect trailing content, the input is wrapped in an array
    that ends with a sentinel.

    For duplicate keys, the last value is used. Spark only supports this as a session-wide setting, enabled here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    starts_with_brace = json_text.startswith("{") | json_text.rlike(r"\A\s+\{")
    parsed = F.when(
        starts_with_brace,
        F.try_parse_json(
            F.concat(F.lit("["), json_text, F.lit(f',"{_END_SENTINEL}"]'))
        ),
    )
    is_single_object = F.try_variant_get(name, "$[1]", "string") == _END_SENTINEL
    return with_columns_evaluated_once(df, {name: parsed}).withColumn(
        name, F.when(is_single_object, F.col(name))
    )


def json_field(name: str, path: str, data_type: str) -> Column:
    """Extract the value at a path like ``add.size``, or null if it is missing or cannot be cast to ``data_type``."""
    return F.try_variant_get(name, f"$[0].{path}", data_type)


def has_json_object(name: str, path: str) -> Column:
    """Check whether the value at a path is an object. Any object casts to a struct, even if no fields match."""
    return json_field(name, path, "struct<absent: int>").isNotNull()
