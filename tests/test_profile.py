import math
import sys
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshift.operators import column_stats, duckdb_sql, profile, queries
from lakeshift.operators.column_stats import (
    estimate_distinct_counts,
    merge_sketches,
    sketch_text_columns,
)
from lakeshift.operators.quantiles import exact_quantiles
from tests.helpers import assert_matches_sql, assert_rows_equal, run_duckdb

EDGE_CASE_SCHEMA = "`big.id` bigint, x double, text string, moment timestamp_ntz, nothing int, tags array<int>"
EDGE_CASE_ROWS = [
    (2**62, 0.0, "", datetime(2001, 4, 13), None, [1]),
    (2**62 + 1, -0.0, "Z", datetime(2001, 4, 13, 0, 0, 0, 5000), None, [1]),
    (None, math.nan, "🌱", None, None, []),
    (None, math.inf, "\uffff", None, None, None),
    (None, 3.0, None, None, None, None),
    (None, None, "Z", None, None, None),
]


@pytest.mark.parametrize("summarize", [profile.summarize, profile.summarize_exact])
def test_summary_handles_edge_case_values(frame, summarize):
    stats_by_column = {
        row.column_name: row
        for row in summarize(frame(EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)).collect()
    }
    distinct_counts = {
        name: row.distinct_values for name, row in stats_by_column.items()
    }
    assert distinct_counts == {
        "big.id": 2,
        "x": 2,
        "text": 4,
        "moment": 2,
        "nothing": 0,
        "tags": 2,
    }
    x_stats = stats_by_column["x"]
    assert (x_stats.num_rows, x_stats.null_count, x_stats.null_percentage) == (
        6,
        1,
        Decimal("16.67"),
    )
    assert (
        x_stats.min_number,
        x_stats.max_number,
        x_stats.mean,
        x_stats.q50,
        x_stats.min_text,
    ) == (0, 3, 1, 0, None)
    assert x_stats.std == pytest.approx(math.sqrt(3))
    assert (
        stats_by_column["text"].min_text,
        stats_by_column["text"].max_text,
        stats_by_column["text"].mean,
    ) == ("", "🌱", None)
    assert stats_by_column["moment"].min_text == "2001-04-13 00:00:00.000000"
    assert stats_by_column["moment"].max_text == "2001-04-13 00:00:00.005000"
    assert (
        stats_by_column["nothing"].null_percentage,
        stats_by_column["nothing"].q25,
    ) == (100, None)


@pytest.mark.parametrize("summarize", [profile.summarize, profile.summarize_exact])
def test_summary_of_empty_table_lists_all_columns(frame, summarize):
    summary_df = summarize(frame("a int, b string", []))
    assert_rows_equal(
        summary_df.select("column_name", "num_rows", "distinct_values", "q50"),
        [(c, 0, 0, None) for c in "ab"],
    )


def test_exact_quantiles_match_numpy(frame):
    rng = np.random.default_rng(7)
    groups = {
        "spread": rng.normal(size=5000),
        "one hot value": np.append(np.full(2000, 5.0), rng.uniform(0, 10, 4001)),
        "far outlier": np.append(np.arange(3000.0), 1e18),
        "powers of two": 2.0 ** np.arange(-60, 60),
        "whole range": np.array(
            [-sys.float_info.max, -5e-324, 0, 5e-324, sys.float_info.max]
        ),
        "single": np.array([4.0]),
    }
    value_counts = [
        (name, *pair)
        for name, values in groups.items()
        for pair in zip(*np.unique(values, return_counts=True))
    ]
    quantiles_df = exact_quantiles(
        frame("g string, v double, n bigint", value_counts),
        "g",
        "v",
        "n",
        profile.QUARTILES,
    )
    assert_rows_equal(
        quantiles_df,
        [
            (name, *np.quantile(values, [0.25, 0.5, 0.75]).tolist())
            for name, values in groups.items()
        ],
    )


def test_exact_summary_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_summary(spark, data_dir),
        data_dir,
        duckdb_sql.EXACT_LINEITEM_SUMMARY,
    )


def test_approximate_summaries_are_within_error_bounds(spark, data_dir):
    summaries = queries.approximate_summaries(spark, data_dir).collect()
    for table in ("orders", "lineitem", "events", "funding_deals"):
        column_names, rows = run_duckdb(data_dir, f"FROM {table}")
        stats_by_column = {
            row.column_name: row for row in summaries if row.table_name == table
        }
        assert sorted(stats_by_column) == sorted(column_names)
        for name, values in zip(column_names, zip(*rows)):
            summary = stats_by_column[name]
            valid_values = [
                v
                for v in values
                if v is not None and not (isinstance(v, float) and not math.isfinite(v))
            ]
            assert (summary.num_rows, summary.null_count) == (
                len(values),
                values.count(None),
            )
            assert summary.approx_unique == pytest.approx(
                len(set(valid_values)), rel=0.05, abs=2
            )
            if not isinstance(valid_values[0], int | float):
                assert summary[-7:] == (None,) * 7
                continue
            numbers = np.array(valid_values, float)
            expected = (
                numbers.min(),
                numbers.max(),
                numbers.mean(),
                numbers.std(ddof=1),
            )
            assert (
                summary.min_number,
                summary.max_number,
                summary.mean,
                summary.std,
            ) == pytest.approx(expected)
            for quartile, probability in profile.QUARTILES.items():
                assert np.mean(numbers < summary[quartile]) <= probability + 0.01
                assert np.mean(numbers <= summary[quartile]) >= probability - 0.01


def test_summary_is_independent_of_tasks_per_lane(spark, monkeypatch):
    df = spark.range(0, 300, 1, 7).select(
        F.when(F.col("id") > 100, F.col("id") ** 2 + 1e9).alias("n"), F.lit("a")
    )
    baseline_rows = profile.summarize(df).collect()
    monkeypatch.setattr(column_stats, "TASKS_PER_LANE", 2)
    assert_rows_equal(profile.summarize(df), baseline_rows)


def test_merged_sketches_match_full_dataset_stats(spark):
    text_col = F.when(F.col("id") >= 100, (F.col("id") % 150).cast("string"))
    df = spark.range(400).select(
        F.floor(F.col("id") / 100).alias("part"), text_col.alias("text")
    )
    merged_df = merge_sketches(sketch_text_columns(df, ["text"], by=["part"]))
    assert_rows_equal(
        estimate_distinct_counts(merged_df), [("text", 400, 100, "0", "99", 150)]
    )


def test_describe_lists_columns(frame):
    assert_rows_equal(
        profile.describe(frame("`a b` array<int>", [])),
        [(1, "a b", "array<int>", True)],
    )
