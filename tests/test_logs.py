import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from lakeshift import errors
from lakeshift.deals.model import DEAL_COLUMNS
from lakeshift.lake.lakehouse import Lake, TableFolder
from lakeshift.logs import duckdb_sql, queries, snapshots
from lakeshift.logs.actions import parse_actions
from lakeshift.plans import import_tables
from lakeshift.plans.copy_tables import copy_tables
from lakeshift.plans.maintenance import maintain_tables
from lakeshift.session import session_settings
from lakeshift.sources.estate import LakeCollection
from lakeshift.sources.logged_table import LoggedTable
from lakeshift.sources.parquet import read_datasets
from tests.helpers import (
    assert_estimates_match_sql,
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    read_tree,
    run_duckdb,
    write_tree,
)
from tests.logged_tables import add, commit_info, metadata, remove, write_table

REPORTS = {
    queries.lake_log_validation: duckdb_sql.LOG_VALIDATION,
    queries.lake_live_files: duckdb_sql.LIVE_FILES,
    queries.lake_current_rows: duckdb_sql.CURRENT_ROWS,
    queries.lake_rows_at_version: duckdb_sql.ROWS_AT_VERSION_2,
    queries.lake_rows_at_time: duckdb_sql.ROWS_ON_FIRST_OF_MAY,
    queries.lake_row_changes: duckdb_sql.LATEST_ROW_CHANGES,
    queries.lake_history: duckdb_sql.COMMIT_HISTORY,
    queries.lake_latest_commits: duckdb_sql.FIVE_LATEST_COMMITS,
    queries.lake_version_growth: duckdb_sql.VERSION_GROWTH,
    queries.lake_growth_forecast: duckdb_sql.GROWTH_FORECAST,
    queries.lake_restorable_versions: duckdb_sql.RESTORABLE_VERSIONS,
    queries.lake_column_catalog: duckdb_sql.COLUMN_CATALOG,
    queries.lake_schema_changes: duckdb_sql.SCHEMA_CHANGES,
    queries.lake_list_tables: duckdb_sql.LISTED_TABLES,
    queries.lake_list_files: duckdb_sql.FILE_INVENTORY,
    queries.lake_folder_sizes: duckdb_sql.FOLDER_SIZES,
    queries.lake_table_sizes: duckdb_sql.TABLE_SIZES,
    queries.lake_vacuum_plan: duckdb_sql.DELETABLE_FILES,
    queries.lake_compaction_plan: duckdb_sql.COMPACTABLE_FOLDERS,
    queries.lake_file_statistics: duckdb_sql.MISSING_STATISTICS,
    queries.lake_file_audit: duckdb_sql.FILE_PROBLEMS,
    queries.import_logged_tables: duckdb_sql.IMPORT_REPORT,
    queries.imported_rows: duckdb_sql.IMPORTED_ROWS,
}
LOG_LINES_SCHEMA = "lake_id bigint, table_name string, commit_version bigint, line_no int, action_json string"
ROWS_SCHEMA = "lake_id bigint, " + ", ".join(
    f"{name} string" for name in ["table_name", "file_path", *DEAL_COLUMNS]
)

# Transaction logs keyed by table and version, including synthetic corruption.
EDGE_CASE_LOGS = {
    "readded": {
        0: [
            metadata(("a", "string"), ("a", "long"), ("b", "long"), partitions=["b"]),
            add("x%20y+z"),
            commit_info(1),
        ],
        1: [
            remove("x y+z"),
            remove("unknown"),
            add("p=1/b", None, 2),
            commit_info(6),
            commit_info(2, "SECOND"),
        ],
        2: [
            add("x y+z", 7, 3, numRecords=2, nullCount={"Amount": 1}),
            {"metaData": {"schemaString": "{"}},
        ],
        3: [
            add("c", 5, 4),
            remove("c"),
            add("p=1/b", 3, 5, maxValues={"Company": "A"}),
            commit_info(3),
        ],
        4: [
            metadata(("b", {"type": "array"}), ("c", "long")),
            {"add": {"size": 1}},
            {"txn": {}},
            remove("p=1/b", 6),
        ],
    },
    "dbo/nested": {0: [add("a"), add("b")], 1: [remove("b", None)], 2: [{}]},
    "emptied": {0: [add("a"), commit_info(1)], 1: [remove("a"), commit_info(6)]},
    "vacuumed": {0: [add("gone"), add("a"), commit_info(1)], 1: [{}], 2: [{}]},
    "gap": {0: [add("a")], 2: [add("b")]},
    "cut off later": {0: [add("a")], 1: [{}], 2: [{}], 3: ['{"add":{"path":"b"']},
    "newer reader": {
        0: [{"protocol": {"minReaderVersion": 3}}, add("a")],
        1: [{}],
        2: [{}],
    },
}
EDGE_CASE_FILES = [
    "a",
    "b",
    "c",
    "p=1/b",
    "x y+z",
    "stray",
    "_temporary/a",
    "p=1/.hidden",
]


@pytest.fixture(scope="module")
def odd_estate(frame, tmp_path_factory) -> str:
    lines = [
        (
            1,
            table,
            version,
            line_no,
            action if isinstance(action, str) else json.dumps(action),
        )
        for table, versions in EDGE_CASE_LOGS.items()
        for version, actions in versions.items()
        for line_no, action in enumerate(actions)
    ]
    files = [
        (lake, table, file)
        for lake in (1, 2)
        for table in EDGE_CASE_LOGS
        for file in EDGE_CASE_FILES
    ]
    rows = [
        (*file, company, None, "", "n/a", "i", "1/1/22")
        for file in files
        for company in ("same", file[2], "same")
    ]
    listing = [
        (lake, f"Tables/{table}/{file}", False, 10, datetime(2024, 1, 1))
        for lake, table, file in files
    ]
    listing += [
        (1, "Files/a/b.csv", False, None, None),
        (1, "Files/empty", True, None, None),
    ]
    listing += [
        (1, f"Tables/dim/_delta_log/{digit * 20}.json", False, 1, None)
        for digit in "09"
    ]
    datasets = {
        "lake_log": frame(LOG_LINES_SCHEMA, lines[::-1]),
        "lake_rows": frame(ROWS_SCHEMA, rows),
        "lake_listing": frame(
            "lake_id bigint, item_path string, is_directory boolean, size_bytes bigint, modified_at timestamp_ntz",
            listing * 2,
        ),
    }
    folder = tmp_path_factory.mktemp("estate")
    for name, df in datasets.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql(spark, data_dir, report):
    assert_matches_sql(report(spark, data_dir), data_dir, REPORTS[report])


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_sql_on_edge_case_logs(spark, odd_estate, report):
    assert_matches_sql(report(spark, odd_estate), odd_estate, REPORTS[report])


def test_table_profiles_match_sql(spark, data_dir):
    profiles_df = queries.lake_summarize_approx(spark, data_dir)
    assert_estimates_match_sql(
        profiles_df, data_dir, duckdb_sql.CURRENT_COLUMN_PROFILES
    )


def test_previews_return_up_to_ten_current_rows_per_table(spark, data_dir):
    current_rows = [
        row[:2] + row[4:] for row in run_duckdb(data_dir, duckdb_sql.CURRENT_ROWS)[1]
    ]
    previews = queries.lake_table_previews(spark, data_dir).collect()
    assert to_multiset(row[:2] + row[3:] for row in previews) <= to_multiset(
        current_rows
    )
    row_counts = Counter(row[:2] for row in current_rows)
    expected = [
        (*table, row_no)
        for table, count in row_counts.items()
        for row_no in range(1, min(count, 10) + 1)
    ]
    assert_rows_equal([row[:3] for row in previews], expected)


def test_log_line_must_be_single_complete_json_object(frame):
    valid = [
        "{}",
        ' {"unknown": [1]} ',
        '{"add": 5}',
        '{"add": {"size": "many"}}',
        '{"a": 1e999}',
    ]
    # Synthetic malformed log lines.
    invalid = [
        "",
        "null",
        "5",
        '"text"',
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a":{}',
    ]
    invalid += [
        '{"add":{"path":"a"}},"end of text"',
        '{},"end of text"]',
        '{},"end of text"] and more',
    ]
    log_df = frame(
        LOG_LINES_SCHEMA,
        [(1, "t", 0, line_no, text) for line_no, text in enumerate(valid + invalid)],
    )
    validation_df = parse_actions(log_df).select("line_no", "is_valid")
    assert_rows_equal(
        validation_df, enumerate([True] * len(valid) + [False] * len(invalid))
    )


def test_log_line_with_duplicate_json_keys_is_valid(frame):
    log_df = frame(
        LOG_LINES_SCHEMA,
        [
            (
                1,
                "t",
                0,
                1,
                '{"add": {"path": "a", "size": 1, "size": 2, "tags": {"k": "1", "k": "2"}}}',
            )
        ],
    )
    assert_rows_equal(
        parse_actions(log_df).select("is_valid", "file_path", "size_bytes"),
        [(True, "a", 2)],
    )


def test_action_prefilter_keeps_unicode_escaped_keys(frame):
    log_df = frame(
        LOG_LINES_SCHEMA,
        [(1, "t", 0, 1, r'{"\u0061dd": {"path": "a"}}'), (1, "t", 0, 2, '{"txn": {}}')],
    )
    assert_rows_equal(parse_actions(log_df, "add").select("file_path"), [("a",)])


def test_all_rejected_tables_are_reported(spark, odd_estate):
    inputs = read_datasets(spark, odd_estate, "lake_log", "lake_rows")

    def get_rejections(result: snapshots.JobResult) -> dict[str, str]:
        return dict(result.refused.drop("lake_id").collect())

    unreadable = {
        "gap": "versions are missing",
        "newer reader": "a newer reader is needed",
    }
    malformed = {"cut off later": "a log line is broken"}
    missing_files = {"vacuumed": "data files are no longer stored"}
    assert get_rejections(snapshots.read_current(*inputs)) == unreadable | malformed
    assert get_rejections(
        snapshots.read_at_version(*inputs, 2)
    ) == unreadable | missing_files | {"emptied": "the version is unknown"}
    snapshot = snapshots.read_at_time(*inputs, datetime(2024, 5, 1))
    assert get_rejections(snapshot) == unreadable | malformed | missing_files | {
        "dbo/nested": "no version is that old"
    }


def test_retried_import_tasks_are_idempotent(spark, odd_estate, tmp_path, monkeypatch):
    def simulate_retry(task):
        def run_twice(*args):
            *task_args, batches = args
            batches = list(batches)
            list(task(*task_args, batches))
            return task(*task_args, batches)

        return run_twice

    for name in ("_move_partitions", "_commit_tables"):
        monkeypatch.setattr(
            import_tables, name, simulate_retry(getattr(import_tables, name))
        )
    report = queries.import_logged_tables(spark, odd_estate, str(tmp_path))
    assert_matches_sql(report, odd_estate, duckdb_sql.IMPORT_REPORT)
    assert Lake(spark, tmp_path / "1").table("local_readded").version == 0


def test_reimport_overwrites_target_tables(spark, odd_estate, tmp_path):
    for _ in range(2):
        queries.import_logged_tables(spark, odd_estate, str(tmp_path))
    lake = Lake(spark, tmp_path / "1")
    assert [path.name for path in tmp_path.iterdir()] == ["1"]
    assert lake.table_names() == ["local_dbo/nested", "local_emptied", "local_readded"]
    assert lake.table("local_readded").version == 1
    assert_rows_equal(
        lake.table("local_readded").read().select("company"),
        [("same",), ("same",), ("x y+z",)],
    )
    assert lake.table("local_emptied").read().columns == DEAL_COLUMNS


@pytest.fixture
def logged(spark, tmp_path) -> LoggedTable:
    """Write a partitioned log-based table in which version 2 replaces one of the two live files."""
    folder = tmp_path / "lakes [1]" / "north" / "Tables" / "deals (50%)"
    paths = [
        "Month=1/a b",
        "Month=__HIVE_DEFAULT_PARTITION__/c",
        "Month=2/d",
        "Month=2/uncommitted",
    ]
    versions = [
        [
            metadata(
                ("Month", "byte"), ("Lead investors", "string"), partitions=["Month"]
            ),
            commit_info(1),
        ],
        [
            add("Month=1/a%20b.parquet", values={"Month": "1"}),
            add(f"{paths[1]}.parquet"),
            commit_info(2),
        ],
        [
            remove("Month=1/a%20b.parquet"),
            add("Month=2/d.parquet", values={"Month": "2"}),
            commit_info(3, "MERGE"),
        ],
    ]
    files = {f"{path}.parquet": {"Lead investors": [Path(path).name]} for path in paths}
    return LoggedTable(spark, write_table(folder, versions, files))


def test_logged_table_resolves_snapshots_from_log(logged):
    assert logged.read().dtypes == [("Month", "tinyint"), ("Lead investors", "string")]
    assert_rows_equal(logged.read(), [(None, "c"), (2, "d")])
    assert_rows_equal(logged.read(1), [(1, "a b"), (None, "c")])
    assert_rows_equal(logged.read(0), [])
    write_tree(
        logged.log_folder,
        {f"{3:020d}.json": json.dumps(add("Month=3/lost.parquet")).encode()},
    )
    with pytest.raises(errors.VersionUnavailableError):
        logged.read()


def test_commit_line_order_is_preserved_across_input_splits(spark, logged):
    actions = [json.dumps({"txn": {"version": version}}) for version in range(200)]
    write_tree(logged.log_folder, {f"{3:020d}.json": "\n".join(actions).encode()})
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = (
            logged.log_lines()
            .filter("commit_version = 3")
            .select("line_no", "action_json")
            .collect()
        )
    assert [text for _, text in sorted(lines)] == actions


def test_logged_table_read_fails_on_missing_versions_or_files(logged):
    assert_rows_equal(
        logged.history(1).select("commit_version", "operation"), [(2, "MERGE")]
    )
    with pytest.raises(errors.UnknownVersionError):
        logged.read(3)
    write_tree(
        logged.log_folder, {f"{3:020d}.json": json.dumps(add("x7/e.parquet")).encode()}
    )
    with pytest.raises(
        errors.VersionUnavailableError, match="no longer stored.*x7/e.parquet"
    ):
        logged.read()
    write_tree(logged.log_folder, {f"{5:020d}.json": b"{}"})
    with pytest.raises(errors.UnreadableLogError, match="missing"):
        logged.read()


def test_logged_table_copy_preserves_partitioning(spark, logged, lake):
    report = copy_tables(TableFolder(spark, logged.path.rpartition("/")[0]), lake)
    assert_rows_equal(report, [("deals (50%)", "deals (50%)", "copied", 2, None)])
    assert lake.table("deals (50%)").partition_by == ["Month"]
    assert_rows_equal(lake.table("deals (50%)").read(), logged.read())


def test_logged_table_is_read_only(spark, logged, frame):
    folder = TableFolder(spark, logged.path.rpartition("/")[0])
    files_before = read_tree(logged.path)
    with pytest.raises(errors.TableExistsError, match="log-based"):
        folder.table("deals (50%)").append(frame("v int", [(1,)]))
    assert_rows_equal(
        maintain_tables(folder).report.select("status"), [("skipped",), ("skipped",)]
    )
    assert read_tree(logged.path) == files_before


def test_lake_collection_is_scanned_from_storage(spark, logged, tmp_path):
    lakes = LakeCollection(spark, tmp_path / "lakes [1]")
    stored_df = lakes.stored_rows(StructType.fromDDL("`Lead investors` string"))
    current = snapshots.read_current(lakes.log_lines(), stored_df)
    expected = [("north", "deals (50%)", 2, name) for name in "cd"]
    assert_rows_equal(
        current.rows.select(
            "lake_id", "table_name", "commit_version", "Lead investors"
        ),
        expected,
    )
    assert lakes.listing.filter("NOT is_directory").count() == 7
