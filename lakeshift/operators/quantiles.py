"""Exact quantiles without sorting a column or collecting its values on one node.

Spark's ``percentile`` keeps every distinct value in one task's memory. Here each pass builds a small
histogram of the range known to contain a target rank, and narrows that range to one of its bins,
until a single value is left. A few passes suffice for billions of distinct values.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakeshift.frames import create_local_dataframe

_NUM_BINS = 1024


class _Range(NamedTuple):
    """A group's values from ``low`` to ``high`` inclusive. ``first_rank`` is the zero-based rank of ``low``."""

    group: str
    low: float
    high: float
    first_rank: int


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a column per probability ``p``, interpolated at position ``p * (n - 1)``.

    ``value_col`` holds a finite double or null, and ``weight_col`` holds its frequency. Intended for a few
    large groups, such as the columns of a table, because all histograms are held in driver memory.
    """
    values = df.select(
        F.col(group_col).alias("group"),
        F.col(value_col).alias("value"),
        F.col(weight_col).alias("weight"),
    )
    values = values.filter(F.col("value").isNotNull())
    group_stats = (
        values.groupBy("group")
        .agg(F.min("value"), F.max("value"), F.sum("weight"))
        .collect()
    )
    search_ranges = {
        (name, round_fn(p * (count - 1))): _Range(name, low, high, 0)
        for name, low, high, count in group_stats
        for p in probabilities.values()
        for round_fn in (math.floor, math.ceil)
    }
    while unresolved_ranges := sorted(
        {span for span in search_ranges.values() if span.low < span.high}
    ):
        bins = _compute_histograms(values, unresolved_ranges)
        for (name, rank), span in search_ranges.items():
            if span in bins:
                search_ranges[name, rank] = bins[span][
                    bisect_right(bins[span], rank, key=lambda b: b.first_rank) - 1
                ]

    def interpolate(name: str, position: float) -> float:
        lower = search_ranges[name, math.floor(position)].low
        upper = search_ranges[name, math.ceil(position)].low
        return (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )

    results = [
        (name, *[interpolate(name, p * (n - 1)) for p in probabilities.values()])
        for name, _, _, n in group_stats
    ]
    schema = StructType(
        [
            df.schema[group_col],
            *[StructField(name, DoubleType()) for name in probabilities],
        ]
    )
    return create_local_dataframe(df.sparkSession, results, schema)


def _compute_histograms(
    values: DataFrame, spans: list[_Range]
) -> dict[_Range, list[_Range]]:
    """Split each range into sorted, non-empty bins. A range's endpoints always fall in different bins.

    There are at most two ranges per group and quantile, regardless of the number of values.
    """
    range_rows = [
        (index, span.group, span.low, span.high) for index, span in enumerate(spans)
    ]
    ranges = create_local_dataframe(
        values.sparkSession,
        range_rows,
        "span int, group string, low double, high double",
    )
    # Halve the values when the range width would otherwise overflow a double.
    scale = F.when(F.col("high") - F.col("low") == float("inf"), 0.5).otherwise(1.0)
    fraction = (F.col("value") * scale - F.col("low") * scale) / (
        F.col("high") * scale - F.col("low") * scale
    )
    bin_stats = (
        values.join(F.broadcast(ranges), "group")
        .filter(F.col("value").between(F.col("low"), F.col("high")))
        .groupBy("span", F.floor(fraction * _NUM_BINS))
        .agg(F.min("value"), F.max("value"), F.sum("weight"))
    )
    bins = defaultdict(list)
    cumulative_counts = defaultdict(int)
    for index, _, low, high, count in sorted(bin_stats.collect()):
        span = spans[index]
        bins[span].append(
            _Range(span.group, low, high, span.first_rank + cumulative_counts[span])
        )
        cumulative_counts[span] += count
    return bins
