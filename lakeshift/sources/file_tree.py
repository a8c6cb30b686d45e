"""List, read and copy directory trees of raw files using Spark tasks.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``. An exact
copy must include them, so each task accesses the file system directly for its partition of the paths.
"""

import codecs
import hashlib
import math
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lakeshift import storage, workspace
from lakeshift.frames import create_local_dataframe
from lakeshift.operators.joins import union_all
from lakeshift.session import setting_in_bytes

# Maximum number of subfolders a task recurses into. The rest are redistributed in the next pass.
FOLDERS_PER_TASK = 2000

SPLIT_COLUMNS = ["piece", "pieces"]

Batches = Iterator[pa.RecordBatch]

_BLOCK_BYTES = 8 * 1024 * 1024
_ROWS_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "rel_path": pa.string(),
        "is_directory": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_pending": pa.bool_(),
    }
)


def list_tree(
    spark: SparkSession,
    root: str,
    subfolder: str | None = None,
    folders: Iterable[str] = ("",),
) -> DataFrame:
    """Recursively list a folder, returning ``rel_path``, ``is_directory``, ``size_bytes`` and ``modified_at`` (UTC).

    The listing can be restricted to specific ``folders`` under the root, or to one ``subfolder`` of each
    top-level directory.
    """
    root = storage.qualify_path(spark, root)
    if not storage.is_folder(root):
        raise FileNotFoundError(f"There is no folder at {root}")
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    listing_dfs = []
    # The first pass stops as soon as it has found a few folders per core.
    pending_df = create_local_dataframe(spark, zip(folders), "rel_path string")
    max_pending = 4 * spark.sparkContext.defaultParallelism
    while True:
        entries_df = pending_df.mapInArrow(
            partial(_list_partition, root, subfolder, max_pending), schema
        )
        listing_df, metrics = workspace.materialize_with_metrics(
            entries_df, F.count_if("is_pending").alias("pending")
        )
        listing_dfs.append(listing_df)
        if not metrics["pending"]:
            return union_all(listing_dfs).where(~F.col("is_pending")).drop("is_pending")
        pending_df = spread(
            listing_df.where("is_pending").select("rel_path"), "rel_path"
        )
        max_pending = math.inf


def list_files(
    spark: SparkSession,
    root: str,
    subfolder: str | None = None,
    folders: Iterable[str] = ("",),
) -> DataFrame:
    """Return only the files from ``list_tree``, adding each file's full path as ``source``."""
    root = storage.qualify_path(spark, root)
    files_df = (
        list_tree(spark, root, subfolder, folders)
        .where(~F.col("is_directory"))
        .drop("is_directory")
    )
    return files_df.withColumn("source", F.concat(F.lit(f"{root}/"), "rel_path"))


def list_files_at_path(spark: SparkSession, path: str) -> DataFrame:
    """Return ``list_files`` for a folder, or a single row with a null ``rel_path`` for a file."""
    path = storage.qualify_path(spark, path)
    file_info = storage.info(path)
    if not file_info.is_file:
        return list_files(spark, path)
    row = (None, file_info.size, file_info.mtime.replace(tzinfo=None), path)
    return create_local_dataframe(
        spark,
        [row],
        "rel_path string, size_bytes bigint, modified_at timestamp_ntz, source string",
    )


def with_contents(files: DataFrame) -> DataFrame:
    """Add a ``content`` column with the bytes of each ``source`` file. Each file must fit in memory."""
    return map_files(files, "content binary", _read)


def compute_tree_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``rel_path``, ``size_bytes`` and ``sha256`` of every file under ``root``, for verifying a copy."""
    files_df = list_files(spark, root).select("rel_path", "size_bytes", "source")
    return map_files(files_df, "sha256 string", _hash_files).drop("source")


def copy_files(
    files: DataFrame, staging_parent: str, text_only: bool = False
) -> DataFrame:
    """Eagerly copy each ``source`` to its ``target``, overwriting existing files, and add a ``sha256`` column.

    Each file is streamed to a staging folder and then moved into place, so targets are never partially written
    and the copy is idempotent. ``staging_parent`` must be on the same file system as the targets. With
    ``text_only``, files that are not valid UTF-8 are skipped and get a null digest.
    """
    with workspace.staging_folder(staging_parent) as staging:
        return workspace.materialize(
            map_files(files, "sha256 string", partial(_copy_files, staging, text_only))
        )


def move_tree(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a new name: in one step where the store can, and otherwise file by file in tasks."""
    if storage.renames_folders(source):
        storage.move(source, target)
        return
    files_df = list_files(spark, source).select(
        "source", F.concat(F.lit(f"{target}/"), "rel_path").alias("target")
    )
    spread(files_df, "source").mapInArrow(_move_files, files_df.schema).write.format(
        "noop"
    ).mode("append").save()


def spread(paths: DataFrame, *path_columns: str) -> DataFrame:
    """Repartition the paths across all cores. Spark would otherwise coalesce such small rows into one partition."""
    return paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, *path_columns
    )


def plan_file_splits(files: DataFrame, splittable: Column | bool = True) -> DataFrame:
    """Split files by ``size_bytes`` into one row per split, with its index (``piece``) and split count (``pieces``).

    As with Spark's built-in readers, each task is assigned about ``spark.sql.files.maxPartitionBytes``.
    """
    spark = files.sparkSession
    max_split_bytes = setting_in_bytes(spark, "spark.sql.files.maxPartitionBytes")
    num_splits = F.greatest(
        F.when(F.lit(splittable), F.ceil(F.col("size_bytes") / max_split_bytes)),
        F.lit(1),
    )
    total_splits, total_bytes = files.agg(
        F.sum(num_splits), F.sum("size_bytes")
    ).first()
    num_partitions = max(
        min(total_splits or 1, spark.sparkContext.defaultParallelism),
        math.ceil((total_bytes or 0) / max_split_bytes),
    )
    splits_df = files.select(
        "*",
        F.explode(F.sequence(F.lit(0), num_splits - 1)).alias("piece"),
        num_splits.alias("pieces"),
    )
    return splits_df.repartition(num_partitions)


def map_files(
    files: DataFrame, added_columns_ddl: str, add: Callable[[Batches], Batches]
) -> DataFrame:
    """Repartition the files by ``source`` and apply ``add`` to each partition to append columns."""
    return spread(files, "source").mapInArrow(
        add, StructType([*files.schema, *StructType.fromDDL(added_columns_ddl)])
    )


def _list_partition(
    root: str, subfolder: str | None, enough: float, batches: Batches
) -> Batches:
    folders = deque(
        folder for batch in batches for folder in batch["rel_path"].to_pylist()
    )
    for entries in batched(_walk(root, subfolder, folders, enough), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _walk(
    root: str, subfolder: str | None, folders: deque[str], enough: float
) -> Iterator[dict]:
    """List breadth-first until the per-task limit is hit or ``enough`` folders are queued; yield those as pending."""
    remaining_visits = len(folders) + FOLDERS_PER_TASK
    while remaining_visits and 0 < len(folders) < enough:
        folder, remaining_visits = folders.popleft(), remaining_visits - 1
        for child in storage.list_children(f"{root}/{folder}"):
            path = f"{folder}/{child.base_name}" if folder else child.base_name
            is_above_subfolder = subfolder and not folder
            if not child.is_file:
                folders.append(f"{path}/{subfolder}" if is_above_subfolder else path)
            if not is_above_subfolder:
                size = child.size if child.is_file else None
                yield dict(
                    zip(
                        _ENTRY_SCHEMA.names,
                        (path, not child.is_file, size, child.mtime, False),
                    )
                )
    yield from ({"rel_path": folder, "is_pending": True} for folder in folders)


def _read(batches: Batches) -> Batches:
    for batch in batches:
        start, contents, buffered_bytes = 0, [], 0
        for end, source in enumerate(batch["source"].to_pylist(), 1):
            contents.append(storage.read_bytes(source))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BLOCK_BYTES or end == batch.num_rows:
                yield batch[start:end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                start, contents, buffered_bytes = end, [], 0


def _hash_files(batches: Batches) -> Batches:
    for batch in batches:
        digests = []
        for source in batch["source"].to_pylist():
            with storage.open_input(source) as stream:
                digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
        yield batch.append_column("sha256", pa.array(digests, pa.string()))


def _move_files(batches: Batches) -> Batches:
    for batch in batches:
        for source, target in zip(
            batch["source"].to_pylist(), batch["target"].to_pylist()
        ):
            # On a task retry, some files may already have been moved.
            if storage.exists(source) or not storage.exists(target):
                storage.move(source, target)
        yield batch


def _copy_files(staging: str, text_only: bool, batches: Batches) -> Batches:
    for batch in batches:
        digests = []
        for source, target in zip(
            batch["source"].to_pylist(), batch["target"].to_pylist()
        ):
            temp_path = f"{staging}/{uuid.uuid4().hex}"
            try:
                digests.append(_copy_and_hash(source, temp_path, text_only))
            except UnicodeDecodeError:
                digests.append(None)
            else:
                storage.move(temp_path, target)
        yield batch.append_column("sha256", pa.array(digests, pa.string()))


def _copy_and_hash(source: str, target: str, text_only: bool) -> str:
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    with storage.open_input(source) as reader, storage.open_output(target) as writer:
        while block := reader.read(_BLOCK_BYTES):
            if text_only:
                decoder.decode(block)
            digest.update(block)
            writer.write(block)
    decoder.decode(b"", final=True)
    return digest.hexdigest()
