"""Process the commit logs of existing tables as a stream of lines. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.functions.dates import from_epoch_ms
from lakeshift.lake.table import Batch, LakeTable
from lakeshift.lake.upsert import rows_with_keys, upsert
from lakeshift.logs.actions import FILE_KEY, LOG_ORDER, TABLE_KEY, parse_actions
from lakeshift.session import session_settings
from lakeshift.streaming.pieces import for_each_piece

_ACTIVITY_KEYS = ["lake_id", "commit_day", "operation"]
# State is unbounded, so keep it on disk and checkpoint only the changes from each micro-batch.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table_status(
    lines_df: DataFrame,
    files_table: LakeTable,
    status_table: LakeTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each table's ``latest_version``, ``live_files`` and ``live_bytes`` in ``status_table``.

    ``files_table`` stores the latest action per file in log order, including removes, so a remove that arrives before
    its add still takes precedence. Lines without a file path share one row per table, which tracks its version.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not files_table.has_applied(batch):
            actions_df = parse_actions(batch_df).select(
                *FILE_KEY, *LOG_ORDER, "is_add", "size_bytes"
            )
            upsert(files_table, actions_df, FILE_KEY, LOG_ORDER, batch)
        if not status_table.has_applied(batch):
            totals_df = (
                rows_with_keys(files_table, batch_df, TABLE_KEY)
                .groupBy(*TABLE_KEY)
                .agg(
                    F.max("commit_version").alias("latest_version"),
                    F.count_if("is_add").alias("live_files"),
                    F.zeroifnull(
                        F.sum(F.when(F.col("is_add"), F.col("size_bytes")))
                    ).alias("live_bytes"),
                )
            )
            upsert(status_table, totals_df, TABLE_KEY, ["latest_version"], batch)

    return for_each_piece(lines_df, write_batch, checkpoint, interval)


def count_commit_activity(
    lines_df: DataFrame,
    activity_table: LakeTable,
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``commits``, ``tables_touched`` and ``last_commit_at`` per lake, UTC day and operation.

    Streaming aggregations do not support distinct counts, so tables are deduplicated within each group first.
    State holds one small entry per table, day and operation, and each micro-batch writes only the updated groups.
    Every state partition writes files in every micro-batch, and Spark never coalesces these partitions, so the
    default is one per core. The partition count is fixed when the checkpoint is first used.
    """
    committed_at = from_epoch_ms(F.col("committed_ms"))
    commits_df = (
        parse_actions(lines_df, "commitInfo")
        .filter(committed_at.isNotNull())
        .select(
            *TABLE_KEY,
            committed_at.alias("committed_at"),
            committed_at.cast("date").alias("commit_day"),
            F.coalesce("operation", F.lit("UNKNOWN")).alias("operation"),
        )
    )
    distinct_tables_df = commits_df.select(
        *_ACTIVITY_KEYS, "table_name"
    ).dropDuplicates()
    counts_df = (
        commits_df.drop("table_name")
        .unionByName(distinct_tables_df, allowMissingColumns=True)
        .groupBy(*_ACTIVITY_KEYS)
        .agg(
            F.count("committed_at").alias("commits"),
            F.count("table_name").alias("tables_touched"),
            F.max("committed_at").alias("last_commit_at"),
        )
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A replayed micro-batch must run in full so that Spark can rebuild its state. Totals are absolute, not deltas.
        upsert(activity_table, batch_df, _ACTIVITY_KEYS, ["commits"], batch)

    spark = lines_df.sparkSession
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(num_partitions), **_ROCKSDB_STATE_CONFIG},
    ):
        return for_each_piece(
            counts_df, write_batch, checkpoint, interval, output_mode="update"
        )
