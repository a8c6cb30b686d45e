"""Limits, per-group rankings and running totals that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.operators.joins import null_safe_join


def limit_rows(
    df: DataFrame, limit: int | None, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return up to ``limit`` rows, sorting first if ``order_by`` is given. Both ``None`` and 0 mean no limit."""
    if not limit:
        return df
    return (df.orderBy(*order_by) if order_by else df).limit(limit)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_size: int,
) -> DataFrame:
    """Add the lag of the non-null ``value_col`` by ``order_col``, computed in blocks like ``with_running_totals``."""
    blocked_df = df.withColumn("_block", F.floor(F.col(order_col) / block_size))
    block_keys = [*keys, "_block"]
    block_lags = blocked_df.withColumn(
        output_col,
        F.lag(value_col).over(Window.partitionBy(*block_keys).orderBy(order_col)),
    )
    boundary_lags = (
        blocked_df.groupBy(*block_keys)
        .agg(F.max_by(value_col, order_col).alias("_last"))
        .select(
            *block_keys,
            F.lag("_last")
            .over(Window.partitionBy(*keys).orderBy("_block"))
            .alias("_carried"),
        )
    )
    return null_safe_join(block_lags, boundary_lags, block_keys).select(
        *df.columns, F.coalesce(output_col, "_carried").alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    totals: Mapping[str, Column],
    block_size: int,
) -> DataFrame:
    """Add cumulative sums ordered by ``order_col``, which must be numeric and unique within each group.

    ``totals`` maps each new column to the non-null expression that it sums. Each group is split into blocks
    spanning ``block_size`` values of ``order_col``. Blocks are summed in parallel, so the task that combines
    them handles only one subtotal per block, regardless of group size.
    """
    blocked_df = df.withColumn(
        "_block", F.floor(F.col(order_col) / block_size)
    ).withColumns(dict(totals))
    block_keys = [*keys, "_block"]
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_running_totals = blocked_df.withColumns(
        {name: F.sum(name).over(running_window) for name in totals}
    )
    block_offsets = (
        blocked_df.groupBy(*block_keys)
        .agg(*[F.sum(name).alias(name) for name in totals])
        .select(
            *block_keys,
            *[
                F.sum(name).over(prior_blocks_window).alias(f"_before_{name}")
                for name in totals
            ],
        )
    )
    running_totals = [
        (F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name)
        for name in totals
    ]
    return null_safe_join(block_running_totals, block_offsets, block_keys).select(
        *df.columns, *running_totals
    )
