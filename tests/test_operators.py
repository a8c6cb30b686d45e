import random
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lakeshift.errors import SchemaMismatchError
from lakeshift.operators import duckdb_sql, lookup, queries
from lakeshift.operators.columns import (
    align_to_schema,
    clean_column_names,
    convert_from_text,
    convert_to_text,
    trim_strings,
)
from lakeshift.operators.dedupe import first_per_key, latest_per_key
from lakeshift.operators.joins import null_safe_join, union_all
from lakeshift.operators.ordering import (
    limit_rows,
    with_running_totals,
    top_n_per_group,
    with_lag,
)
from lakeshift.session import session_settings
from lakeshift.sources.parquet import read_dataset
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    get_query_plan,
)


def test_text_conversion_is_lossless(frame):
    schema = """`a.b` bigint, d double, t timestamp_ntz, day date, n decimal(38, 9), b binary,
        m map<string, array<timestamp_ntz>>"""
    ts = datetime(2024, 1, 31, 23, 59, 7, 120)
    rows = [
        (
            -(2**63),
            5e-324,
            ts,
            date(1, 1, 1),
            Decimal("0.000000001"),
            bytes(range(256)),
            {"k": [ts, None]},
        ),
        (0, float("nan"), ts.replace(microsecond=0), None, Decimal(10**28), b"", {}),
        (None, float("-inf"), None, None, None, None, None),
    ]
    typed_df = frame(schema, rows)
    text_df = convert_to_text(typed_df)
    assert {data_type for _, data_type in text_df.dtypes} == {"string"}
    assert [row.t for row in text_df.collect()] == [
        "2024-01-31 23:59:07.00012",
        "2024-01-31 23:59:07",
        None,
    ]
    assert to_multiset(convert_from_text(text_df, typed_df.schema)) == to_multiset(rows)
    assert_rows_equal(convert_to_text(text_df), text_df)


def test_events_round_trip_through_text(spark, data_dir):
    df = read_dataset(spark, data_dir, "events")
    assert to_multiset(
        convert_from_text(queries.table_as_text(spark, data_dir), df.schema)
    ) == to_multiset(df)


def test_trimming_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.trimmed_table(spark, data_dir), data_dir, duckdb_sql.TRIMMED_UPDATES
    )


def test_cleaning_handles_special_characters_in_column_names(frame):
    df = trim_strings(
        frame("`Date.reported` string, `a``b` string, `A B` int", [("\tx ", None, 1)])
    )
    assert clean_column_names(df, "upper").collect()[0].asDict() == {
        "DATE_REPORTED": "x",
        "A_B": None,
        "A_B_2": 1,
    }


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("a int", "missing column 'b'"),
        ("a int, b string, c int", "unexpected"),
        ("a bigint, b string", "not int"),
    ],
)
def test_align_to_schema_rejects_mismatched_schemas(frame, schema, complaint):
    with pytest.raises(SchemaMismatchError, match=complaint):
        align_to_schema(frame(schema, []), frame("a int, b string", []).schema)


def test_first_and_latest_per_key_order_nulls_lowest(frame):
    df = frame(
        "k string, o int, v string",
        [(None, 2, "a"), (None, None, "b"), ("", 1, "c"), ("", 1, "c")],
    )
    assert_rows_equal(
        first_per_key(df, ["k"], ["o"]), [(None, None, "b", 2), ("", 1, "c", 2)]
    )
    assert_rows_equal(latest_per_key(df, ["k"], ["o"]), [(None, 2, "a"), ("", 1, "c")])


def test_null_safe_join_is_an_equi_join(frame):
    left_df = frame("`k.1` int, l int", [(None, 1), (0, 2), (1, 3)])
    right_df = frame("`k.1` int, r int", [(None, 4), (1, 5)])
    assert_rows_equal(
        null_safe_join(left_df, right_df, ["k.1"]), [(None, 1, 4), (1, 3, 5)]
    )
    assert_rows_equal(null_safe_join(left_df, right_df, ["k.1"], "left_anti"), [(0, 2)])
    assert "NestedLoop" not in get_query_plan(
        null_safe_join(left_df, right_df, ["k.1"])
    )


@pytest.fixture
def skewed(spark):
    """Yield an eight-partition DataFrame in which a third of the rows have a null join key."""
    disabled_optimizations = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, disabled_optimizations | {"spark.sql.shuffle.partitions": "32"}
    ):
        yield spark.range(0, 3000, 1, 8).withColumn(
            "k", F.when(F.col("id") % 3 > 0, F.col("id"))
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("bound", "strategy"), [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(
    skewed, frame, monkeypatch, how, bound, strategy
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", bound)
    lookup_df = frame("k int, v string", [(None, "hot"), (1, "cold"), (3, "unmatched")])
    joined_df = lookup.Lookup.of(lookup_df, ["k"]).join(skewed, how)
    assert strategy in get_query_plan(joined_df)
    assert_rows_equal(joined_df, null_safe_join(skewed, lookup_df, ["k"], how))


def test_large_lookup_join_splits_hot_key_across_tasks(skewed, frame):
    joined_df = lookup.Lookup(frame("k bigint", [(None,)]), ["k"], is_small=False).join(
        skewed
    )
    rows_per_task = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 1000 and max(rows_per_task) <= 250


def test_union_fills_missing_columns(frame):
    dfs = [
        frame("a int", [(1,)]),
        frame("b int, a int", [(2, 3)]),
        frame("b int", [(4,)]),
    ]
    assert_rows_equal(union_all(dfs), [(1, None), (3, 2), (None, 4)])


def test_limit_of_none_or_zero_returns_all_rows(spark):
    df = spark.range(5)
    assert [limit_rows(df, limit).count() for limit in (None, 0, 2, 9)] == [5, 5, 2, 5]
    assert_rows_equal(limit_rows(df, 2, [F.desc("id")]), [(3,), (4,)])


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(9).withColumn("k", F.col("id") < 8),
        ["k"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert_rows_equal(top_df, [(7, True, 1), (6, True, 2), (8, False, 1)])
    assert "2, Partial" in get_query_plan(top_df)


@pytest.mark.parametrize("block_width", [1, 7, 10_000])
def test_running_totals_are_independent_of_block_width(frame, block_width):
    rng, expected = random.Random(1), []
    for key in ("a", None):
        positions = sorted(rng.sample(range(-50, 200), 60))
        amounts = [rng.randint(-9, 9) for _ in positions]
        expected += zip([key] * 60, positions, amounts, accumulate(amounts))
    df = frame("k string, position int, amount int", [row[:3] for row in expected])
    assert_rows_equal(
        with_running_totals(
            df, ["k"], "position", {"total": F.col("amount")}, block_width
        ),
        expected,
    )


@pytest.mark.parametrize("block_width", [1, 4, 10_000])
def test_lag_works_across_block_boundaries(frame, block_width):
    expected = [
        (None, -3, "a", None),
        (None, 0, "b", "a"),
        (None, 1, "c", "b"),
        (None, 9, "d", "c"),
        (1, 2, "e", None),
    ]
    df = frame("k int, position int, v string", [row[:3] for row in expected])
    assert_rows_equal(
        with_lag(df, ["k"], "position", "v", "before", block_width), expected
    )
