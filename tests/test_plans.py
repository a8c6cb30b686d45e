"""Tests for physical plan properties that cannot be verified from query results on small tables."""

import re

import pytest

from lakeshift.catalog.queries import catalog_table_sizes
from lakeshift.deals.queries import deduplicated_deals
from lakeshift.logs.queries import (
    lake_file_audit,
    lake_list_files,
    lake_log_validation,
    lake_row_changes,
    lake_table_previews,
)
from tests.helpers import get_query_plan


def test_filters_and_projections_are_pushed_down_to_lake_scan(lake, frame):
    lake.table("t").create(frame("a int, b int, c int", [(1, 2, 3)]))
    plan = get_query_plan(lake.table("t").read().filter("a > 0").select("b"))
    assert "GreaterThan(a,0)" in plan and "ReadSchema: struct<a:int,b:int>" in plan


def test_filters_and_projections_are_pushed_down_to_report_scans(spark, data_dir):
    pushed_filters = (
        "Not(EqualTo(is_directory,true)), StringStartsWith(item_path,Files/)"
    )
    assert pushed_filters in get_query_plan(lake_list_files(spark, data_dir))
    assert "view_definition" not in get_query_plan(catalog_table_sizes(spark, data_dir))


def test_log_line_is_parsed_once_and_only_for_required_fields(spark, data_dir):
    plan = get_query_plan(lake_log_validation(spark, data_dir))
    assert plan.count("parseJson") == 1
    assert set(re.findall(r"\$\[0\]\.([\w.]+)", plan)) == {"protocol.minReaderVersion"}


def test_deduplication_uses_partial_aggregation_before_single_shuffle(spark, data_dir):
    post_shuffle_plan, pre_shuffle_plan = get_query_plan(
        deduplicated_deals(spark, data_dir)
    ).split("Exchange")
    assert "partial_min_by" in pre_shuffle_plan and "Window" not in post_shuffle_plan


@pytest.mark.parametrize(
    "report", [lake_table_previews, lake_row_changes, lake_file_audit]
)
def test_stored_rows_are_filtered_by_broadcast_join_on_file_path_before_shuffle(
    spark, data_dir, report
):
    plan_above_scan = get_query_plan(report(spark, data_dir)).partition(
        "lake_rows.parquet"
    )[0]
    assert re.search(
        r"BroadcastHashJoin .*file_path", plan_above_scan.rpartition("Exchange")[2]
    )
