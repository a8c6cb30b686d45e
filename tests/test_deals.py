import pytest
from pyspark.sql import functions as F

from lakeshift.deals import duckdb_sql, queries
from lakeshift.deals.industries import write_industry_totals
from lakeshift.plans.checked_load import validate_types
from lakeshift.sources.parquet import read_dataset
from tests.helpers import (
    assert_estimates_match_sql,
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb,
)


def test_industry_totals_match_sql(spark, lake, data_dir):
    lake.table("deals").create(read_dataset(spark, data_dir, "funding_deals"))
    assert_matches_sql(
        write_industry_totals(lake).read(), data_dir, duckdb_sql.INDUSTRY_TOTALS
    )


def test_profile_per_batch_matches_sql(spark, data_dir):
    assert_estimates_match_sql(
        queries.profile_per_batch(spark, data_dir),
        data_dir,
        duckdb_sql.PROFILE_PER_BATCH,
    )


def test_appending_working_table_adds_only_duplicate_rows(spark, data_dir):
    _, [(row_count, distinct_count)] = run_duckdb(
        data_dir, "SELECT count(*), count(DISTINCT funding_deals) FROM funding_deals"
    )
    created, appended = sorted(queries.explore_and_append(spark, data_dir).collect())
    assert (*created[:2], *created[3:]) == (
        0,
        "ErrorIfExists",
        row_count,
        row_count,
        distinct_count,
    )
    assert (*appended[:2], *appended[3:]) == (
        1,
        "Append",
        20,
        row_count + 20,
        distinct_count,
    )
    assert created.committed_at <= appended.committed_at


def test_file_statistics_aggregated_by_month_match_sql(spark, data_dir):
    month = (
        F.regexp_extract("file_path", "/month=([0-9]+)/", 1)
        .try_cast("int")
        .alias("month")
    )
    file_stats = queries.monthly_file_statistics(spark, data_dir).filter(
        "column_name = 'company'"
    )
    monthly_stats = file_stats.groupBy(month).agg(
        F.sum("num_rows"), F.sum("null_count"), F.min("min_value"), F.max("max_value")
    )
    sql = f"""SELECT month, count(*), count(*) - count(company), min(company), max(company)
              FROM ({duckdb_sql.DEALS_WITH_DATE_PARTS}) GROUP BY month"""
    assert_rows_equal(monthly_stats, run_duckdb(data_dir, sql)[1])


def test_rejected_deals_preserve_raw_values(frame):
    deals = frame(
        "amount string, valuation string, date_reported string",
        [("\u00a0$1,000 ", "n/a", None), ("N/A", "$5", " 2/30/22")],
    )
    result = validate_types(deals, queries.CONVERSIONS, queries.NULL_MARKERS)
    assert_rows_equal(result.loaded, [(1000, None, None)])
    assert_rows_equal(
        result.rejected,
        [("N/A", "$5", " 2/30/22", None, 5, None, "amount,date_reported")],
    )
