"""Apply numbered batches to a table in order. Every job here is safe to rerun after an interruption."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.lake.ledger import Commit
from lakeshift.lake.table import Batch, LakeTable
from lakeshift.lake.upsert import upsert
from lakeshift.operators.column_stats import (
    estimate_distinct_counts,
    merge_sketches,
    sketch_text_columns,
)

UPSERT_JOB = "upsert_deliveries"
APPEND_JOB = "append_deliveries"

# Maximum number of pending batch numbers to fetch at a time.
LOOK_AHEAD = 1000


def iter_pending_batches(
    table: LakeTable, job: str, df: DataFrame, batch_column: str
) -> Iterator[tuple[Batch, DataFrame]]:
    """Yield the batches that a job has not yet committed to the table, in ascending order."""
    batch_number = F.col(batch_column)
    last_batch = table.last_batch(job)
    while True:
        pending_df = (
            df
            if last_batch is None
            else df.filter(batch_number.isNull() | (batch_number > last_batch))
        )
        pending_numbers = (
            pending_df.select(batch_number)
            .distinct()
            .orderBy(batch_number)
            .take(LOOK_AHEAD)
        )
        for (last_batch,) in pending_numbers:
            if last_batch is None:
                raise ValueError(f"Some delivered rows have no {batch_column}")
            yield Batch(job, last_batch), df.filter(batch_number == last_batch)
        if len(pending_numbers) < LOOK_AHEAD:
            return


def append_batches(table: LakeTable, df: DataFrame, batch_column: str) -> list[Commit]:
    """Append each pending batch as one table version, and return the new commits."""
    return [
        table.append(batch_df, batch)
        for batch, batch_df in iter_pending_batches(table, APPEND_JOB, df, batch_column)
    ]


def upsert_batches(
    table: LakeTable,
    df: DataFrame,
    batch_column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> list[Commit]:
    """Upsert each pending batch as one table version, and return the new commits.

    The batch number is committed atomically with its rows, so each batch is applied exactly once.
    """
    return [
        upsert(table, batch_df.drop(batch_column), keys, order_by, batch)
        for batch, batch_df in iter_pending_batches(table, UPSERT_JOB, df, batch_column)
    ]


def get_upsert_metrics(table: LakeTable) -> DataFrame:
    """Return the commit version and the inserted, updated and stale key counts for each applied ``batch_no``."""
    commits = (
        table.history()
        .withColumn("batch_no", F.col("progress")[UPSERT_JOB])
        .filter("batch_no IS NOT NULL")
    )
    # Later commits inherit the job's progress, so attribute each batch to the first version that records it.
    metrics = [
        F.min_by("metrics", "commit_version")[name].alias(name)
        for name in ("inserted", "updated", "stale")
    ]
    return commits.groupBy("batch_no").agg(
        F.min("commit_version").alias("commit_version"), *metrics
    )


def append_and_profile(
    table: LakeTable,
    profiles: LakeTable,
    df: DataFrame,
    batch_column: str,
    text_columns: Sequence[str],
) -> DataFrame:
    """Append each pending batch, and return the cumulative table profile as of each applied batch.

    ``profiles`` stores a mergeable sketch per batch and column. Each sketch is computed from only the previous
    sketch and the new rows, so the cost per batch does not grow with the table.
    """
    for batch, batch_df in iter_pending_batches(profiles, APPEND_JOB, df, batch_column):
        if not table.has_applied(batch):
            table.append(batch_df, batch)
        sketches = sketch_text_columns(batch_df, text_columns)
        if profiles.exists():
            previous_sketches = profiles.read().filter(
                F.col(batch_column) == profiles.last_batch(APPEND_JOB)
            )
            sketches = merge_sketches(
                sketches.unionByName(previous_sketches.drop(batch_column))
            )
        batch_number = F.lit(batch.number).cast(df.schema[batch_column].dataType)
        profiles.append(sketches.select(batch_number.alias(batch_column), "*"), batch)
    if not profiles.exists():
        return estimate_distinct_counts(
            sketch_text_columns(df, text_columns, by=[batch_column])
        )
    return estimate_distinct_counts(profiles.read())
