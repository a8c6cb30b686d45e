"""Per-column statistics for groups of rows, such as files, tables or batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from lakeshift.functions.names import column
from lakeshift.functions.text import as_text

# 2^14 HyperLogLog registers give a 0.8% standard error in at most 16 KB, and are near-exact at low cardinality.
_SKETCH_BITS = 14
TASKS_PER_LANE = 512

# Builds named aggregate expressions from a column and its data type.
AggregateBuilder = Callable[[Column, DataType], dict[str, Column]]


def compute_column_bounds(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``num_rows``, ``null_count`` and string-typed ``min_value`` and ``max_value`` per group and column."""
    return aggregate_per_column(rows, columns, by, _min_max_aggregates)


def sketch_text_columns(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Like ``compute_column_bounds``, with a distinct-count ``sketch``. The results can be merged later."""
    partial_stats = aggregate_per_partition_group(
        rows,
        columns,
        by,
        lambda value, kind: _min_max_aggregates(value, kind)
        | {"sketch": sketch(value)},
    )
    return merge_sketches(partial_stats, by)


def merge_sketches(partial_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial results of ``sketch_text_columns`` into one row per group and column."""
    return partial_stats.groupBy(*by, "column_name").agg(
        F.sum("num_rows").alias("num_rows"),
        F.sum("null_count").alias("null_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def estimate_distinct_counts(stats: DataFrame) -> DataFrame:
    """Replace each ``sketch`` with its estimated distinct count, ``approx_unique``."""
    return stats.withColumn("approx_unique", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def aggregate_per_partition_group(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_aggregates: AggregateBuilder,
) -> DataFrame:
    """Run ``aggregate_per_column`` on each group of adjacent partitions. The caller merges the partial results.

    Every task produces sketches of several KB per column, too much for a single task to merge on very large inputs.
    """
    partition_group = F.floor(F.spark_partition_id() / TASKS_PER_LANE)
    return aggregate_per_column(
        rows.withColumn("_lane", partition_group),
        columns,
        [*by, "_lane"],
        build_aggregates,
    )


def aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_aggregates: AggregateBuilder,
) -> DataFrame:
    """Compute ``num_rows``, ``null_count`` and aggregates of the ``normalize_for_stats`` values per group and column.

    All columns are aggregated in one pass and then unpivoted, so the input rows are never exploded.
    """
    value_exprs = {
        f"_value_{position}": normalize_for_stats(rows.schema[name])
        for position, name in enumerate(columns)
    }
    normalized_df = rows.withColumns(value_exprs)

    def build_stats_struct(name: str, value: str) -> Column:
        aggregates = build_aggregates(
            F.col(value), normalized_df.schema[value].dataType
        )
        fields = {
            "column_name": F.lit(name),
            "_filled": F.count(column(name)),
            **aggregates,
        }
        return F.struct([aggregate.alias(alias) for alias, aggregate in fields.items()])

    stats_array = F.array(list(map(build_stats_struct, columns, value_exprs))).alias(
        "_columns"
    )
    wide_df = normalized_df.groupBy(*by).agg(
        F.count("*").alias("num_rows"), stats_array
    )
    long_df = wide_df.select(*by, "num_rows", F.inline_outer("_columns"))
    null_count = (F.col("num_rows") - F.col("_filled")).alias("null_count")
    metric_cols = long_df.columns[long_df.columns.index("_filled") + 1 :]
    return long_df.select(*by, "column_name", "num_rows", null_count, *metric_cols)


def normalize_for_stats(field: StructField) -> Column:
    """Convert NaN and infinity to null, -0.0 to 0.0, and nested values to strings."""
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, DoubleType | FloatType):
        return F.when(F.abs(value) < float("inf"), value + 0.0)
    return (
        value
        if isinstance(data_type, AtomicType) and data_type != VariantType()
        else as_text(value, data_type)
    )


def format_as_text(value: Column, kind: DataType) -> Column:
    """Format a value as a string. Timestamps are padded to six fractional digits for a consistent width."""
    text = as_text(value, kind)
    if not isinstance(kind, TimestampType | TimestampNTZType):
        return text
    fraction = F.split_part(text, F.lit("."), F.lit(2))
    return F.concat(
        F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0")
    )


def sketch(value: Column) -> Column:
    """Return an aggregate that builds a HyperLogLog sketch of the non-null values."""
    # Hash first to support every data type, as well as empty strings, which the sketch would otherwise skip.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS)


def _min_max_aggregates(value: Column, kind: DataType) -> dict[str, Column]:
    return {
        "min_value": format_as_text(F.min(value), kind),
        "max_value": format_as_text(F.max(value), kind),
    }
