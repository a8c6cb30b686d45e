"""Test helpers for comparing rows in any order, checking against DuckDB, inspecting plans and simulating crashes."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame

from lakeshift.lake.ledger import Commit, Ledger
from lakeshift.lake.table import LakeTable
from lakeshift.session import session_settings


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual, expected = to_multiset(actual), to_multiset(expected)
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    rows_match = len(extra) == len(missing) and all(map(_nearly_equal, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} unexpected rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"


def run_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_duckdb(data_dir, sql)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def assert_estimates_match_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Like ``assert_matches_sql``, but the last column may differ by 5% or by 2, whichever is larger."""
    columns, rows = run_duckdb(data_dir, sql)
    assert actual.columns == columns
    expected = {row[:-1]: row[-1] for row in rows}
    estimates = actual.collect()
    assert Counter(row[:-1] for row in estimates) == Counter(list(expected))
    assert all(
        abs(row[-1] - expected[row[:-1]]) <= max(2, 0.05 * expected[row[:-1]])
        for row in estimates
    )


def get_query_plan(df: DataFrame) -> str:
    full_plan_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with session_settings(df.sparkSession, full_plan_conf), redirect_stdout(
        StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def read_tree(directory: str | Path) -> dict[str, bytes]:
    """Return the contents of every file under a local directory, keyed by relative path."""
    root = Path(str(directory).removeprefix("file://"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def get_data_files(table: LakeTable, version: int | None = None) -> set[str]:
    """Return the data files of a table version (the current version by default)."""
    return {
        file
        for (file,) in table.files_of(table.ledger.get(version))
        .files()
        .select("_file")
        .collect()
    }


def write_tree(directory: str | Path, files: Mapping[str, bytes]) -> str:
    root = Path(str(directory).removeprefix("file://"))
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


class SimulatedCrash(Exception):
    """Raised to simulate a job's process crashing."""


@contextmanager
def crash_at_commit(
    table: LakeTable, version: int, after_recording: bool = False
) -> Iterator[None]:
    """Raise ``SimulatedCrash`` when a job commits the given table version within this context."""
    original_add = Ledger.add

    def add_or_crash(ledger: Ledger, commit: Commit) -> None:
        should_crash = ledger.table_path == table.path and commit.version == version
        if after_recording or not should_crash:
            original_add(ledger, commit)
        if should_crash:
            raise SimulatedCrash

    with patch.object(Ledger, "add", add_or_crash):
        yield


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float) and math.isnan(value):
        return "not a number"
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _nearly_equal(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
