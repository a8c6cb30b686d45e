"""Deduplicate rows by key.

Both operators use aggregates rather than ranking windows. With map-side partial aggregation, even a
heavily skewed key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.names import quote_identifier


def struct_of(columns: Sequence[str]) -> Column:
    """Combine the columns into a struct, which sorts field by field with nulls first."""
    return F.struct([quote_identifier(name) for name in columns])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order_by``, with the key's row count as ``copies``."""
    first = F.min_by(_pack_non_key_columns(df, keys), struct_of(order_by))
    grouped = df.groupBy([quote_identifier(key) for key in keys]).agg(
        first.alias("_row"), F.count("*").alias("copies")
    )
    return grouped.select(*_unpack_columns(df, keys), "copies")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order_by``. Null is a valid key, and nulls sort first."""
    latest = F.max_by(_pack_non_key_columns(df, keys), struct_of(order_by))
    return (
        df.groupBy([quote_identifier(key) for key in keys])
        .agg(latest.alias("_row"))
        .select(_unpack_columns(df, keys))
    )


def _pack_non_key_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct_of([name for name in df.columns if name not in keys])


def _unpack_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        quote_identifier(name) if name in keys else f"_row.{quote_identifier(name)}"
        for name in df.columns
    ]
