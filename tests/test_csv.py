import gzip
import uuid
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.functions.paths import file_name
from lakeshift.plans.checked_load import validate_csv, ingest_csv
from lakeshift.session import session_settings
from lakeshift.sources.csv_files import read_csv, read_lines, write_csv
from tests.helpers import assert_rows_equal, read_tree, get_query_plan, write_tree

VALID_LINES = {
    "a,1": ("a", 1),
    '"a, ""b""","+007"': ('a, "b"', 7),
    ' a"b ,-2147483648': (' a"b ', -(2**31)),
    '"",': (None, None),
    ",": (None, None),
    "a\rb,2": ("a\rb", 2),
    '"' + '""' * 50_000 + '",3': ('"' * 50_000, 3),
}
# Synthetic malformed lines, mapped to their expected rejection reasons.
MALFORMED_LINES = {
    '"a,1': "bad quoting",
    '"a"b,1': "bad quoting",
    'a,"1""': "bad quoting",
    "a": "wrong number of fields",
    "\t": "wrong number of fields",
    "a,1,": "wrong number of fields",
    "a, 1": "bad count",
    "a,1.0": "bad count",
    "a,2147483648": "bad count",
    "a,١": "bad count",
}


def test_ingest_loads_valid_lines_and_quarantines_malformed_lines(
    spark, lake, tmp_path
):
    valid_csv = "\r\n".join(["\ufeffname,count", *VALID_LINES, "", "  ", "a,1"])
    malformed_csv = (
        "\n".join([*MALFORMED_LINES, "\ufeffname,count", "name,count"]) + "\n"
    )
    input_dir = write_tree(
        tmp_path / "in",
        {
            "one 1.csv": valid_csv.encode(),
            "sub/two.csv": malformed_csv.encode(),
            "none.csv": b"",
        },
    )
    table = lake.table("t")
    quarantine = lake.table("rejects")
    for _ in range(2):
        ingest_csv(
            input_dir, StructType.fromDDL("name string, count int"), table, quarantine
        )

    basenames = {"source_file": file_name(F.col("source_file"))}
    assert_rows_equal(
        table.read().withColumns(basenames),
        [("one 1.csv", *row) for row in [*VALID_LINES.values(), ("a", 1)]],
    )
    assert_rows_equal(
        quarantine.read().withColumns(basenames),
        [("two.csv", *line) for line in MALFORMED_LINES.items()],
    )


def test_ingest_does_not_silently_skip_data_files(lake, tmp_path):
    files = {
        "_2.csv": b"a,2",
        ".3": b"a,3",
        "_old/4.csv": b"a,4",
        "5.csv.gz": gzip.compress(b"a,5\n"),
        "_SUCCESS": b"",
    }
    input_dir = write_tree(
        tmp_path / "_in", files | {"._2.csv.crc": b"crc", "_temporary/0/6.csv": b"a,6"}
    )
    table = lake.table("t")
    quarantine = lake.table("rejects")
    ingest_csv(
        input_dir, StructType.fromDDL("name string, count int"), table, quarantine
    )
    assert_rows_equal(table.read().select("count"), zip([2, 3, 4, 5]))
    assert_rows_equal(
        quarantine.read(),
        [(f"file://{input_dir}/_temporary/0/6.csv", None, "file skipped")],
    )


def test_byte_order_mark_is_preserved_on_first_data_line(spark, tmp_path):
    # The line in bad.csv deliberately omits the count field.
    input_dir = write_tree(
        tmp_path, {"sound.csv": "\ufeffa,1".encode(), "bad.csv": "\ufeffb".encode()}
    )
    with validate_csv(
        read_lines(spark, input_dir), StructType.fromDDL("name string, count int")
    ).parsed_once() as result:
        assert_rows_equal(result.loaded.select("name", "count"), [("\ufeffa", 1)])
        assert_rows_equal(result.rejected.select("raw_line"), [("\ufeffb",)])
        assert "regexp" not in get_query_plan(result.loaded) + get_query_plan(
            result.rejected
        )


@pytest.mark.parametrize("piece_bytes", ["1", "4", "1k"])
def test_lines_are_read_exactly_once_across_input_splits(spark, tmp_path, piece_bytes):
    file_path = (
        write_tree(tmp_path, {"a": "a\n\n\né🌱 is long\r\nb\nend".encode()}) + "/a"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": piece_bytes}):
        assert_rows_equal(
            read_lines(spark, file_path).select("raw_line"),
            zip(["a", "", "", "é🌱 is long", "b", "end"]),
        )


TEXT = st.none() | st.text('",\\\n\r\t #\ufeff\0a🌱', max_size=4)


@settings(max_examples=15)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=30))
@example(
    [
        (None, None),
        ("", ""),
        ("NULL", "n/a"),
        ("a", "b"),
        ("\r\n", '""'),
        ("x" * 100_000, "\\"),
    ]
)
def test_round_trip_preserves_strings(spark, frame, tmp_path, rows):
    df = frame("a string, b string", rows)
    output_dir = str(tmp_path / uuid.uuid4().hex)
    write_csv(df, output_dir)
    assert_rows_equal(read_csv(spark, output_dir, df.schema), rows)


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        (
            "at timestamp_ntz, body binary, list array<string>",
            [(datetime(2024, 1, 1, 0, 0, 0, 1), b"\0", [None, '"'])],
        ),
        ("only string", [(None,), ("",), (" ",), ("only",), (None,)]),
        ("a int, b int", []),
    ],
    ids=["typed", "one column", "empty"],
)
def test_round_trip_preserves_typed_single_column_and_empty_tables(
    spark, frame, tmp_path, schema, rows
):
    df = frame(schema, rows).coalesce(1)
    write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "out"), df.schema), rows)


def test_export_writes_standard_csv(frame, tmp_path):
    write_csv(
        frame("a string, b string, c string", [('say "hi", twice', "", None)]),
        str(tmp_path / "out"),
    )
    (content,) = (
        content
        for name, content in read_tree(tmp_path / "out").items()
        if name.endswith(".csv")
    )
    assert content == b'a,b,c\n"say ""hi"", twice","",\n'
