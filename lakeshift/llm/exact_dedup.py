"""Exact deduplication by Grace hashing: partition by content until each bucket fits in a hash table.

1. A map-side combine merges the duplicates within each task into one record. This limits skew: even a text that
   makes up a third of the corpus enters the shuffle only about once per task.
2. Spark's shuffle is the first level of partitioning. If a partition does not fit in the task's hash table, it is
   partitioned further into spill files in the shared directory.

Hashes only select buckets and slots. Texts are compared byte for byte, and each is shuffled once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.llm import grace_hash
from lakeshift.llm.documents import WHITESPACE, sanitize_text

HASH_TABLE_BYTES = 32 << 20


def remove_whitespace(text: Column | str = "text") -> Column:
    text = sanitize_text(text)
    # Literal replacement works on the raw bytes, so one call per character is several times faster than one regex.
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame, content: Column | None = None, table_bytes: int = HASH_TABLE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Rows are duplicates if their ``content`` is equal. It defaults to ``text`` with whitespace removed, so null,
    empty and blank texts form one group. ``text_sha256`` is the content's digest. The survivor is the row with the
    most code points in ``text``, with ties broken by the smallest ``doc_id``, nulls first. Exactly one row per group
    is ``kept``, even if that row is repeated. ``table_bytes`` limits the size of each task's hash table, although
    a single text of any length is always accepted.
    """
    rows = docs.select(
        _dedup_key(content), F.array(_survivor_sort_key()).alias("members")
    )
    # Each record's document IDs stay in this table, so a single task never collects all the IDs of a huge group.
    records = workspace.materialize(
        _combine_partitions(rows, _merge_members, table_bytes, rows.columns).select(
            F.monotonically_increasing_id().alias("record"),
            "content",
            F.sha2("content", 256).alias("text_sha256"),
            F.sort_array("members").alias("rows"),
        )
    )

    summary = F.struct(
        F.col("rows")[0].alias("best"),
        "record",
        F.size("rows").cast("long").alias("size"),
    )
    summaries = records.select(
        "content", F.array(summary).alias("members")
    ).repartition("content")
    survivors = _group_partitions(
        summaries, _merge_members, table_bytes, "members"
    ).select(
        "members",
        F.array_min("members").alias("winner"),
        F.aggregate(
            "members.size", F.lit(0).cast("long"), lambda total, size: total + size
        ).alias("group_size"),
    )
    survivors = survivors.select(
        "winner", "group_size", F.explode("members.record").alias("record")
    )

    joined = records.drop("content").join(survivors.hint("merge"), "record")
    return joined.select(
        "*", F.posexplode("rows.doc_id").alias("rank", "doc_id")
    ).select(
        "doc_id",
        F.col("winner.best.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("winner.record") == F.col("record")) & (F.col("rank") == 0)).alias(
            "kept"
        ),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, table_bytes: int = HASH_TABLE_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with all their columns.

    Each record carries its full row, so no join is needed. The deduplication key is computed on both sides of the
    shuffle instead of being shuffled with the row.
    """

    def to_records(df: DataFrame) -> DataFrame:
        return df.select(
            _dedup_key(content),
            _survivor_sort_key().alias("preference"),
            F.struct("*").alias("row"),
        )

    candidates = _combine_partitions(
        to_records(docs), _keep_preferred, table_bytes, ["row"]
    ).select("row.*")
    repartitioned = to_records(candidates.repartition(_dedup_key(content)))
    return _group_partitions(repartitioned, _keep_preferred, table_bytes, "row").select(
        "row.*"
    )


def _dedup_key(content: Column | None) -> Column:
    return (
        (remove_whitespace() if content is None else sanitize_text(content))
        .cast("binary")
        .alias("content")
    )


def _survivor_sort_key() -> Column:
    return F.struct((-F.length(sanitize_text())).alias("shortness"), "doc_id")


def _combine_partitions(
    records: DataFrame,
    merge: grace_hash.MergeFunction,
    table_bytes: int,
    columns: list[str],
) -> DataFrame:
    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            merged.select(columns)
            for merged in grace_hash.combine(batches, merge, table_bytes // 2)
        )

    return records.mapInArrow(combine_batches, records.select(columns).schema)


def _group_partitions(
    records: DataFrame, merge: grace_hash.MergeFunction, table_bytes: int, column: str
) -> DataFrame:
    shared_dir = workspace.shared_root(records.sparkSession)

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task attempt gets its own directory, so a retry never sees partially written files.
        with workspace.staging_folder(shared_dir) as spill_dir:
            for merged in grace_hash.group(
                batches, merge, table_bytes, f"{spill_dir}/bucket"
            ):
                yield merged.select([column])

    return records.mapInArrow(group_batches, records.select(column).schema)


def _merge_members(records: pa.RecordBatch, groups: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    members = records["members"].take(order)
    merged = pa.ListArray.from_arrays(
        members.offsets.take(np.append(starts, len(order))),
        members.values,
        members.type,
    )
    return pa.record_batch(
        [records["content"].take(order[starts]), merged], schema=records.schema
    )


def _keep_preferred(records: pa.RecordBatch, groups: np.ndarray) -> pa.RecordBatch:
    neg_length, doc_id = records["preference"].flatten()
    sort_keys = pa.record_batch(
        [groups, neg_length, doc_id.is_valid(), doc_id],
        ["group", "shortness", "has_id", "id"],
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    return records.take(order[np.diff(groups[order], prepend=-1) != 0])
