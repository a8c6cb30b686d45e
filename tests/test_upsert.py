import uuid

import pytest

from lakeshift.errors import SchemaMismatchError
from lakeshift.lake.compaction import compact
from lakeshift.plans.deliveries import (
    append_and_profile,
    append_batches,
    upsert_batches,
    get_upsert_metrics,
)
from tests.helpers import SimulatedCrash, assert_rows_equal, crash_at_commit

SEQUENCED_SCHEMA = "k string, v int, seq int"


def test_upsert_resumes_from_first_uncommitted_batch(lake, frame):
    table = lake.table("t")
    table.create(frame(SEQUENCED_SCHEMA, [("a", 0, None), ("a", 0, None)]))
    batches_df = frame(
        f"{SEQUENCED_SCHEMA}, batch int",
        [("a", 1, 5, 0), ("b", 1, 1, 0), ("a", 2, 4, 7), ("b", 2, 2, 7)],
    )
    upsert_args = (table, batches_df, "batch", ["k"], ["seq"])
    with crash_at_commit(table, 2), pytest.raises(SimulatedCrash):
        upsert_batches(*upsert_args)
    assert [commit.version for commit in upsert_batches(*upsert_args)] == [2]
    table.append(frame(SEQUENCED_SCHEMA, [("c", 0, None)]))
    compact(table)
    assert upsert_batches(*upsert_args) == []
    assert_rows_equal(table.read(2), [("a", 1, 5), ("b", 2, 2)])
    assert_rows_equal(get_upsert_metrics(table), [(0, 1, 1, 1, 0), (7, 2, 0, 1, 1)])


def test_batches_beyond_look_ahead_are_appended_in_order(lake, frame, monkeypatch):
    monkeypatch.setattr("lakeshift.plans.deliveries.LOOK_AHEAD", 2)
    commits = append_batches(
        lake.table("t"), frame("batch int", zip([7, -1, 3, 0, 3])), "batch"
    )
    assert [(*commit.progress.values(), commit.added_rows) for commit in commits] == [
        (-1, 1),
        (0, 1),
        (3, 2),
        (7, 1),
    ]


def test_upsert_rejects_null_batch_id(lake, frame):
    with pytest.raises(ValueError, match="no batch"):
        upsert_batches(
            lake.table("t"),
            frame("k int, seq int, batch int", [(1, 1, None)]),
            "batch",
            ["k"],
            ["seq"],
        )


def test_profile_updates_incrementally_from_stored_state(lake, frame):
    table = lake.table("t")
    profile_table = lake.table("profiles")
    schema = "batch int, text string"
    assert (
        append_and_profile(
            table, profile_table, frame(schema, []), "batch", ["text"]
        ).count()
        == 0
    )
    append_and_profile(
        table,
        profile_table,
        frame(schema, [(1, None), (2, "b"), (2, "")]),
        "batch",
        ["text"],
    )
    new_batch_df = frame(schema, [(5, "b"), (5, "c")])
    with crash_at_commit(table, 2, after_recording=True), pytest.raises(SimulatedCrash):
        append_and_profile(table, profile_table, new_batch_df, "batch", ["text"])
    assert_rows_equal(
        append_and_profile(table, profile_table, new_batch_df, "batch", ["text"]),
        [
            (1, "text", 1, 1, None, None, 0),
            (2, "text", 3, 1, "", "b", 2),
            (5, "text", 5, 1, "", "c", 3),
        ],
    )
    assert table.read().count() == 5
