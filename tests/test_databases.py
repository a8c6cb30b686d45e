from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from lakeshift import storage
from lakeshift.catalog.columns import get_user_columns
from lakeshift.lake.lakehouse import build_name_filter
from lakeshift.plans.lake_to_catalog import dated_schema_name, publish_to_catalog
from tests.helpers import assert_rows_equal

TYPED_SCHEMA = "id bigint, `Amount ($)` decimal(15, 2), `a.b` string, at timestamp_ntz, day date, body binary, ok boolean"
LONG_TEXT = " é🌱\\\n" * 9000
TYPED_ROWS = [
    (
        2**62 + 1,
        Decimal("0.10"),
        LONG_TEXT,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        date(2024, 1, 2),
        b"\0\xff",
        True,
    ),
    (-1, None, "", None, None, b"", False),
    (None, None, None, None, None, None, None),
]


@pytest.fixture
def gold(tmp_path):
    with duckdb.connect(tmp_path / "gold.duckdb") as conn:
        conn.execute("""
            CREATE TABLE "odd ""types" AS SELECT
                TIMESTAMP '2024-01-02 03:04:05.000006' AS at, 18446744073709551615::UBIGINT AS large,
                TIME '01:02:03' AS clock, [1, NULL] AS list, ''::BLOB AS bytes;
            CREATE TABLE numbers AS SELECT nullif(range // 2, 3) AS n FROM range(100);
            DELETE FROM numbers WHERE n = 10;
            CREATE VIEW small AS FROM numbers WHERE n < 20;
            CREATE TABLE no_rows (a INT)
        """)
    return tmp_path / "gold.duckdb"


def test_publish_replaces_catalog_tables_only_on_success(spark, lake, frame):
    schema = dated_schema_name(date(2024, 7, 2), "test")
    fact_filter = build_name_filter(contains=["fact"])
    for name in ("fact (old)", "fact_b", "other"):
        lake.table(name).create(frame("`a b` int", [(1,)]))
    publish_to_catalog(lake, schema, fact_filter)
    lake.table("fact (old)").overwrite(frame("text string", [("new",)]))
    # Simulate a truncated commit record.
    storage.create_text(lake.table("fact_b").ledger.record_path(1), "{")

    report = publish_to_catalog(lake, schema, fact_filter).select(
        "catalog_table", "status"
    )
    assert_rows_equal(
        report,
        [
            ("test_2024_07_02.fact_old", "published"),
            ("test_2024_07_02.fact_b", "failed"),
        ],
    )
    assert_rows_equal(spark.table(f"{schema}.fact_old"), [("new",)])
    assert_rows_equal(spark.table(f"{schema}.fact_b"), [(1,)])


def test_publish_does_not_drop_managed_table(spark, lake, frame):
    lake.table("managed").create(frame("v int", [(1,)]))
    frame("v int", [(0,)]).write.saveAsTable("default.managed")
    assert publish_to_catalog(lake, "default").first().status == "failed"
    assert_rows_equal(spark.table("default.managed"), [(0,)])
