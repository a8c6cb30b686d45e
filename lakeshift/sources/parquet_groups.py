"""Write rows to separate Parquet files by a high-cardinality key.

``write.partitionBy`` creates a folder and a Hadoop writer for each value, and the driver then commits the folders
sequentially. When most values have few rows, that overhead dominates the write. Here Spark shuffles and
sorts the rows, and each task writes its partition to a single folder using Arrow.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lakeshift import storage, workspace
from lakeshift.operators.dedupe import struct_of
from lakeshift.session import session_settings
from lakeshift.sources.file_tree import Batches

_ROW_GROUP_BYTES = 32 * 1024 * 1024
_FILES_PER_BATCH = 10_000
_ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4"}
_OUTPUT_FILE_SCHEMA = pa.schema({"key": pa.string(), "source": pa.string()})


def write_groups(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """Eagerly write the rows without the string column ``key``, and return each file's key and path (``source``).

    A skewed key is split across tasks and produces multiple files. Use only the returned files: failed or
    retried tasks may leave orphan files in the folder.
    """
    spark = rows.sparkSession
    data_columns = [name for name in rows.columns if name != key]
    if not data_columns:
        raise ValueError(f"The rows have no column to write besides {key}")
    codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
    keyed_df = rows.select(key, struct_of(data_columns)).toDF("key", "row")
    write_partition = partial(
        _write_groups, folder, _ARROW_CODECS.get(codec, codec), _ROW_GROUP_BYTES
    )
    files_df = (
        keyed_df.hint("rebalance", "key")
        .sortWithinPartitions("key")
        .mapInArrow(write_partition, "key string, source string")
    )
    # Every key needs its own file regardless of row count, so even a small write should use all cores.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        return workspace.materialize(files_df.toDF(key, "source"))


def _write_groups(
    folder: str, codec: str, row_group_bytes: int, batches: Batches
) -> Batches:
    attempt_id = uuid.uuid4().hex

    def write_files() -> Iterator[dict]:
        for file_index, (key, keyed_batches) in enumerate(
            groupby(_split_batches_by_key(batches), itemgetter(0))
        ):
            file_path = f"{folder}/{attempt_id}/part-{file_index}-{attempt_id}.parquet"
            _write_file(
                file_path,
                codec,
                _buffer_row_groups(map(itemgetter(1), keyed_batches), row_group_bytes),
            )
            yield {"key": key, "source": file_path}

    for files in batched(write_files(), _FILES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(files, _OUTPUT_FILE_SCHEMA)


def _split_batches_by_key(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Slice each batch at key boundaries, yielding ``(key, rows)`` pairs."""
    for batch in batches:
        rows = pa.RecordBatch.from_struct_array(batch["row"])
        key_runs = pc.run_end_encode(batch["key"])
        for key, (start, end) in zip(
            key_runs.values.to_pylist(), pairwise([0, *key_runs.run_ends.to_pylist()])
        ):
            yield key, rows[start:end]


def _buffer_row_groups(
    batches: Iterable[pa.RecordBatch], row_group_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= row_group_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    yield pa.Table.from_batches(buffer)


def _write_file(target: str, codec: str, row_groups: Iterator[pa.Table]) -> None:
    first_row_group = next(row_groups)
    with (
        storage.open_output(target) as stream,
        pq.ParquetWriter(
            stream, first_row_group.schema, compression=codec, store_schema=False
        ) as writer,
    ):
        for row_group in chain([first_row_group], row_groups):
            writer.write_table(row_group)
