import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshift.functions import paths
from lakeshift.functions.dates import to_epoch_ms, from_epoch_ms, parse_short_date
from lakeshift.functions.names import NAME_CASES, clean_names, proper_case
from lakeshift.functions.numbers import (
    BYTES_PER_MB,
    target_file_count,
    to_megabytes,
    parse_dollars,
)
from lakeshift.functions.text import WHITESPACE, strip
from lakeshift.session import session_settings


@pytest.fixture
def check(frame):
    """Assert that a column expression maps each input value to its expected output."""

    def assert_expression(expression, expected, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in expected])
        assert (
            dict(df.select("value", expression(F.col("value"))).collect()) == expected
        )

    return assert_expression


def test_whitespace_matches_unicode_property():
    # Python also treats the four ASCII separators as whitespace, but Unicode does not.
    expected = {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    } - set("\x1c\x1d\x1e\x1f")
    assert set(WHITESPACE) == expected


def test_strip_removes_only_leading_and_trailing_whitespace(check):
    text = "\u200b\ufeffa \t b\x1f"
    check(
        strip,
        {
            f"{WHITESPACE}{text}{WHITESPACE}": text,
            WHITESPACE: "",
            "": "",
            None: None,
            " 🌱 ": "🌱",
        },
    )


def test_parse_dollars_requires_exact_format(check):
    invalid = [
        "$1000",
        "$1,00",
        "1,000",
        "$1,000\n",
        " $1",
        "$1.5",
        "$١",
        "$",
        "$1,000,000,000,000,000",
        None,
    ]
    valid = {
        "$0": 0,
        "$007": 7,
        "$12,500,000": 12_500_000,
        "$999,999,999,999,999": 999_999_999_999_999,
    }
    check(parse_dollars, valid | dict.fromkeys(invalid))


def test_parse_short_date_returns_null_for_invalid_dates(check):
    invalid = [
        "2/29/23",
        "13/1/22",
        "0/1/22",
        "3/9/2022",
        "3/9/22\n",
        " 3/9/22",
        "2022-03-09",
        "",
        None,
    ]
    valid = {
        "3/9/22": date(2022, 3, 9),
        "02/29/24": date(2024, 2, 29),
        "12/31/99": date(2099, 12, 31),
    }
    check(parse_short_date, valid | dict.fromkeys(invalid))


def test_from_epoch_ms_ignores_session_time_zone(spark, check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123000)
    expected = {
        to_epoch_ms(dst_gap_time): dst_gap_time,
        -1: datetime(1969, 12, 31, 23, 59, 59, 999000),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check(from_epoch_ms, expected | {2**62: None, None: None}, "bigint")


def test_to_megabytes_rounds_half_up_without_double_rounding(check):
    boundary_sizes = [
        (2 * step + 1) * BYTES_PER_MB // 200 + offset
        for step in range(200)
        for offset in (0, 1)
    ]
    sizes = [0, 131072, -131072, 2**62, *boundary_sizes]
    expected = {
        size: (Decimal(size) / BYTES_PER_MB).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for size in sizes
    }
    check(lambda size: to_megabytes(size, BYTES_PER_MB), expected, "bigint")


def test_target_file_count_rounds_up(check):
    check(
        lambda size: target_file_count(size, 10),
        {0: 1, 1: 1, 10: 1, 11: 2, 20: 2, 21: 3},
        "bigint",
    )


def test_percent_decode_does_not_double_decode(check):
    encoded = [
        "a+b%20c",
        "50%2525",
        "S%C3%BCd",
        "100%",
        "%zz%4",
        "%%41",
        "é%2fü",
        "%FF",
        "plain+",
    ]
    check(paths.percent_decode, {path: unquote(path) for path in encoded})


def test_path_helpers(check):
    check(
        paths.parent_folder,
        {"a/b/c": "a/b", "c": "", "/c": "", "a/": "a", "🌱/é": "🌱"},
    )
    check(paths.file_name, {"a/b/c": "c", "c": "c", "a/": ""})
    check(paths.ancestor_folders, {"a/b/c": ["a", "a/b"], "c": [], "a//c": ["a", "a/"]})
    check(paths.normalize_slashes, {"a\\b/c": "a/b/c"})
    check(paths.is_hidden, {"_a/b": True, "a/.b": True, "a_/b.c": False})
    unsafe = ["", "/a", "a/", "a//b", "./a", "a/../b", "a/.."]
    check(
        paths.is_safe_relative_path,
        dict.fromkeys(unsafe, False) | {"a/.b": True, "a/...": True},
    )


def test_clean_names_sanitizes_and_resolves_collisions():
    names = [
        "Amount ($)",
        "amount",
        "amount_2",
        "Café au lait",
        "2nd",
        "合同",
        "ﬁle№",
        "a.b",
    ]
    expected = [
        "amount",
        "amount_2",
        "amount_2_2",
        "cafe_au_lait",
        "_2nd",
        "column",
        "fileno",
        "a_b",
    ]
    assert clean_names(names) == expected
    assert clean_names(["o_orderkey", "2nd try"], "proper") == [
        "O_Orderkey",
        "_2nd_Try",
    ]
    with pytest.raises(ValueError, match="lower, upper, proper"):
        clean_names(names, "title")


@given(st.lists(st.text() | st.text("aA_23 ")), st.sampled_from(list(NAME_CASES)))
def test_clean_names_returns_unique_identifiers_and_is_idempotent(names, case):
    cleaned = clean_names(names, case)
    assert len({name.lower() for name in cleaned}) == len(names)
    assert all(name.isascii() and name.isidentifier() for name in cleaned)
    assert clean_names(cleaned, case) == cleaned


def test_proper_case_expression_matches_python_implementation(check):
    check(
        proper_case,
        {
            name: NAME_CASES["proper"](name)
            for name in ["_2nd_try", "a", "q1x_2", "o_orderkey"]
        },
    )
