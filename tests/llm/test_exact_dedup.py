from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshift import storage, workspace
from lakeshift.llm import duckdb_sql, grace_hash, queries
from lakeshift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_matches_sql, assert_rows_equal, get_query_plan
from tests.llm.samples import generate_text


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def make_numbered_batches(contents: list[bytes]) -> list[pa.RecordBatch]:
    return [
        pa.record_batch(
            {"content": contents, "members": [[n] for n in range(len(contents))]}
        )
    ]


def merge_members(records: pa.RecordBatch, groups: np.ndarray) -> pa.RecordBatch:
    members = defaultdict(list)
    for group, member_ids in zip(groups.tolist(), records["members"].to_pylist()):
        members[group] += member_ids
    return pa.record_batch(
        {
            "content": records["content"].take(list(members)),
            "members": list(members.values()),
        }
    )


def collect_members(batches) -> list[list[int]]:
    return sorted(
        sorted(members) for batch in batches for members in batch["members"].to_pylist()
    )


def test_buckets_are_split_recursively_to_fit_memory_limit(tmp_path):
    def merge_spy(records: pa.RecordBatch, groups: np.ndarray) -> pa.RecordBatch:
        sizes.append(records.nbytes)
        return merge_members(records, groups)

    sizes = []
    records = make_numbered_batches(
        [generate_text(n % 700, 9).encode() for n in range(1500)]
    )
    groups = list(
        grace_hash.group(records, merge_spy, 2000, f"file://{tmp_path}/bucket")
    )
    assert collect_members(groups) == [
        list(range(first, 1500, 700)) for first in range(700)
    ]
    assert max(batch.nbytes for batch in groups) <= 2000 and max(sizes) <= 4000
    assert any(path.name.count("-") >= 2 for path in tmp_path.iterdir())


def test_grouping_handles_oversized_and_skewed_keys(tmp_path):
    groups = grace_hash.group(
        make_numbered_batches([b"x" * 5000] * 100 + [b"y" * 5000]),
        merge_members,
        10,
        f"file://{tmp_path}/b",
    )
    assert collect_members(groups) == [list(range(100)), [100]]


def test_hash_collisions_do_not_merge_distinct_contents(monkeypatch):
    monkeypatch.setattr(grace_hash, "xxh3_64_intdigest", lambda content, seed: 360)
    records = make_numbered_batches(
        [b"the same start %d" % (n % 90) for n in range(180)]
    )
    assert collect_members(grace_hash.combine(records, merge_members, 10**9)) == [
        [n, n + 90] for n in range(90)
    ]


@pytest.mark.parametrize("table_bytes", [1, 10**8])
def test_dedup_keeps_longest_text_then_lowest_id(spark, frame, table_bytes):
    long_text = generate_text(1, 200_000)
    rows = [
        (5, "a b"),
        (3, "ab\n"),
        (1, "ab"),
        (2, "Ab"),
        (4, "a b"),
        (6, None),
        (7, ""),
        (8, " \x0b"),
    ]
    rows += [
        (9, long_text),
        (10, long_text + "!"),
        (11, "twice"),
        (11, "twice"),
        (None, "no id"),
        (12, "no id"),
    ]
    expected = [(n, 3, 3, n == 3, sha256_hex("ab")) for n in (5, 3, 1)] + [
        (n, 8, 3, n == 8, sha256_hex("")) for n in (6, 7, 8)
    ]
    expected += [
        (n, n, 1, True, sha256_hex(dict(rows)[n].replace(" ", "")))
        for n in (2, 4, 9, 10)
    ]
    expected += [(11, 11, 2, is_kept, sha256_hex("twice")) for is_kept in (True, False)]
    expected += [(n, None, 2, n is None, sha256_hex("noid")) for n in (None, 12)]
    docs = frame("doc_id bigint, text string", rows)
    assert_rows_equal(find_exact_duplicates(docs, table_bytes=table_bytes), expected)
    assert_rows_equal(
        drop_exact_duplicates(docs, table_bytes=table_bytes),
        [(n, dict(rows)[n]) for n in (3, 8, 2, 4, 9, 10, 11, None)],
    )
    assert not [
        name
        for name in storage.list_child_names(workspace.shared_root(spark))
        if name.startswith("_staging")
    ]


def test_heavily_duplicated_text_forms_a_single_group(spark):
    text = F.when(F.col("id") % 3 == 0, "everywhere").otherwise(
        F.col("id").cast("string")
    )
    result = find_exact_duplicates(
        spark.range(0, 30_000, 1, 5).select(
            F.col("id").alias("doc_id"), text.alias("text")
        )
    )
    groups = result.groupBy("group_size").agg(F.count("*"), F.count_if("kept"))
    assert_rows_equal(groups, [(1, 20_000, 20_000), (10_000, 10_000, 1)])


def test_dedup_preserves_all_columns_regardless_of_name(frame, no_documents):
    schema = "doc_id bigint, text string, kept boolean, row int, content map<string, int>, `a.b` int"
    canonical_row = (1, "a b", False, 7, {"k": 1}, None)
    same_id_row = (1, "other", None, None, None, 2)
    docs = frame(
        schema,
        [canonical_row, canonical_row, (2, "A B", True, 8, None, 1), same_id_row],
    )
    deduplicated = drop_exact_duplicates(docs, F.lower("text"))
    assert (
        deduplicated.columns == docs.columns
        and get_query_plan(deduplicated).count("Exchange") == 1
    )
    assert_rows_equal(deduplicated, [canonical_row, same_id_row])
    assert_rows_equal(drop_exact_duplicates(no_documents), [])


def test_exact_duplicates_match_duckdb(spark, data_dir):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), data_dir, duckdb_sql.EXACT_DUPLICATES
    )
