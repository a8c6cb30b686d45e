"""Table profiles with one row per column.

Except for row and null counts, all metrics exclude null, NaN and infinite values. Numeric columns report
``min_number`` through ``q75``; other columns report ``min_text`` and ``max_text``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField

from lakeshift import workspace
from lakeshift.frames import create_local_dataframe
from lakeshift.functions.names import column
from lakeshift.operators.column_stats import (
    aggregate_per_partition_group,
    format_as_text,
    sketch,
    normalize_for_stats,
)
from lakeshift.operators.joins import union_all
from lakeshift.operators.quantiles import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# A KLL sketch of this size has a rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2000

_METRICS_SCHEMA = """
    distinct_values bigint, min_text string, max_text string, min_number double, max_number double,
    mean double, std double, q25 double, q50 double, q75 double
"""


def describe(rows: DataFrame) -> DataFrame:
    """Return the position, name, type and nullability of each column without reading any data."""
    fields = [
        (position, f.name, f.dataType.simpleString(), f.nullable)
        for position, f in enumerate(rows.schema, 1)
    ]
    schema = "ordinal_position int, column_name string, column_type string, is_nullable boolean"
    return create_local_dataframe(rows.sparkSession, fields, schema)


def summarize(rows: DataFrame) -> DataFrame:
    """Profile every column in one scan. Only distinct counts and quartiles are approximate."""
    partial_stats = aggregate_per_partition_group(
        rows, rows.columns, (), _mergeable_aggregates
    )
    count = F.col("count")
    mean = F.col("mean")
    column_window = Window.partitionBy("column_name")
    overall_mean = F.try_divide(
        F.sum(count * mean).over(column_window), F.sum(count).over(column_window)
    )
    # Re-center each partition group's squared deviations on the overall mean so that they can be summed.
    sum_squares = count * (F.col("variance") + (mean - overall_mean) ** 2)
    merged_stats = (
        partial_stats.withColumn("squares", sum_squares)
        .groupBy("column_name")
        .agg(
            *[F.sum(name).alias(name) for name in ("num_rows", "null_count")],
            *[F.min(name).alias(name) for name in ("min_text", "min_number")],
            *[F.max(name).alias(name) for name in ("max_text", "max_number")],
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
            F.try_divide(F.sum(count * mean), F.sum(count)).alias("mean"),
            F.sqrt(F.try_divide(F.sum("squares"), F.sum(count) - 1)).alias("std"),
            F.kll_merge_agg_double(
                F.col("ranks").cast("binary"), _QUANTILE_SKETCH_SIZE
            ).alias("ranks"),
        )
    )
    quartiles = {
        name: F.when(
            mean.isNotNull(),
            F.kll_sketch_get_quantile_double("ranks", F.lit(probability)),
        )
        for name, probability in QUARTILES.items()
    }
    return _build_summary(rows, [merged_stats.withColumns(quartiles)])


def summarize_exact(rows: DataFrame) -> DataFrame:
    """Like ``summarize``, with exact distinct counts and linearly interpolated quartiles.

    All metrics are derived from value frequencies, so each column is read once and only each task's
    distinct values are shuffled.
    """
    numeric_fields = [
        field for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_fields = [field for field in rows.schema if field not in numeric_fields]
    profilers = [
        (_profile_numeric_columns, numeric_fields),
        (_profile_non_numeric_columns, non_numeric_fields),
    ]
    return _build_summary(
        rows,
        [
            profiler(_count_value_frequencies(rows, fields))
            for profiler, fields in profilers
            if fields
        ],
    )


def _mergeable_aggregates(value: Column, kind: DataType) -> dict[str, Column]:
    metric_names = [
        "min_text",
        "max_text",
        "count",
        "min_number",
        "max_number",
        "mean",
        "variance",
        "ranks",
    ]
    defaults = dict.fromkeys(metric_names, F.lit(None)) | {"sketch": sketch(value)}
    if not isinstance(kind, NumericType):
        return defaults | {
            "min_text": format_as_text(F.min(value), kind),
            "max_text": format_as_text(F.max(value), kind),
        }
    numeric_value = value.cast("double")
    return defaults | {
        "count": F.count(numeric_value),
        "min_number": F.min(numeric_value),
        "max_number": F.max(numeric_value),
        "mean": F.avg(numeric_value),
        "variance": F.var_pop(numeric_value),
        "ranks": F.kll_sketch_agg_double(numeric_value, _QUANTILE_SKETCH_SIZE),
    }


def _count_value_frequencies(rows: DataFrame, fields: list[StructField]) -> DataFrame:
    """Count each distinct value per column as ``copies``. ``value`` has one struct field per type to avoid casts."""
    values = [normalize_for_stats(field) for field in fields]
    data_types = [field.dataType for field in rows.select(values).schema]
    typed_nulls = {data_type: F.lit(None).cast(data_type) for data_type in data_types}
    slot_names = [f"slot_{index}" for index in range(len(typed_nulls))]

    def build_value_struct(position: int) -> Column:
        slots = (typed_nulls | {data_types[position]: values[position]}).values()
        metadata_cols = F.lit(position).alias("position"), column(
            fields[position].name
        ).isNull().alias("is_null")
        return F.struct(
            *metadata_cols, *[slot.alias(name) for slot, name in zip(slots, slot_names)]
        )

    unpivoted_df = rows.select(
        F.inline_outer(
            F.array([build_value_struct(position) for position in range(len(fields))])
        )
    )
    names = F.lit([field.name for field in fields])
    return (
        unpivoted_df.groupBy(unpivoted_df.columns)
        .agg(F.count("*").alias("copies"))
        .select(
            names[F.col("position")].alias("column_name"),
            "is_null",
            "copies",
            F.struct(slot_names).alias("value"),
        )
    )


def _typed_value_columns(frequencies: DataFrame) -> list[tuple[Column, DataType]]:
    return [
        (F.col("value")[field.name], field.dataType)
        for field in frequencies.schema["value"].dataType
    ]


def _row_count_aggregates() -> list[Column]:
    null_frequency = F.when(F.col("is_null"), F.col("copies")).otherwise(0)
    return [
        F.sum("copies").alias("num_rows"),
        F.sum(null_frequency).alias("null_count"),
    ]


def _profile_non_numeric_columns(frequencies: DataFrame) -> DataFrame:
    typed_cols = _typed_value_columns(frequencies)
    return frequencies.groupBy("column_name").agg(
        *_row_count_aggregates(),
        sum(F.count(value) for value, _ in typed_cols).alias("distinct_values"),
        F.coalesce(
            *[
                format_as_text(F.min(value), data_type)
                for value, data_type in typed_cols
            ]
        ).alias("min_text"),
        F.coalesce(
            *[
                format_as_text(F.max(value), data_type)
                for value, data_type in typed_cols
            ]
        ).alias("max_text"),
    )


def _profile_numeric_columns(frequencies: DataFrame) -> DataFrame:
    """Compute the quartiles (one row per column), then the moments about the median."""
    numeric_value = F.coalesce(
        *[value.cast("double") for value, _ in _typed_value_columns(frequencies)]
    )
    numeric_frequencies = workspace.materialize(
        frequencies.withColumn("value", numeric_value)
    )
    quartiles = exact_quantiles(
        numeric_frequencies, "column_name", "value", "copies", QUARTILES
    )
    # The median is within one standard deviation of the mean, so centering on it avoids catastrophic cancellation.
    deviation = F.col("value") - F.col("q50")
    weight = F.col("copies")
    count = F.sum(F.when(deviation.isNotNull(), weight))
    sum_deviations = F.sum(weight * deviation)
    sum_squares = F.sum(weight * deviation * deviation)
    return (
        numeric_frequencies.join(F.broadcast(quartiles), "column_name", "left")
        .groupBy("column_name", *QUARTILES)
        .agg(
            *_row_count_aggregates(),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("min_number"),
            F.max("value").alias("max_number"),
            (F.col("q50") + sum_deviations / count).alias("mean"),
            F.sqrt(
                F.try_divide(
                    sum_squares - sum_deviations * sum_deviations / count, count - 1
                )
            ).alias("std"),
        )
    )


def _build_summary(rows: DataFrame, metric_dfs: list[DataFrame]) -> DataFrame:
    """Combine the metrics of all columns into the output schema. Also handles empty tables."""
    empty_metrics = create_local_dataframe(rows.sparkSession, [], _METRICS_SCHEMA)
    # The metrics have one row per column, so they are safe to broadcast.
    summary = describe(rows).join(
        F.broadcast(union_all([empty_metrics, *metric_dfs])), "column_name", "left"
    )
    raw_percentage = F.try_divide(
        F.col("null_count").cast("decimal(19,0)") * 100, "num_rows"
    )
    null_percentage = (
        F.round(raw_percentage, 2).cast("decimal(5,2)").alias("null_percentage")
    )
    count_cols = ["num_rows", "null_count"]
    return summary.fillna(0, [*count_cols, "distinct_values"]).select(
        "column_name",
        "column_type",
        *count_cols,
        null_percentage,
        *empty_metrics.columns,
    )
