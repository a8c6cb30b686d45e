"""Compact a table's small files into fewer, larger files without changing its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.names import quote_identifier
from lakeshift.functions.numbers import BYTES_PER_MB, target_file_count
from lakeshift.lake.file_set import FileSet, Load, relative_file_path
from lakeshift.lake.ledger import Commit
from lakeshift.lake.table import LakeTable
from lakeshift.operators.lookup import Lookup

TARGET_FILE_BYTES = 128 * BYTES_PER_MB

# Shuffle consecutive rows together in runs of this length so that sorted data still compresses well.
_ROWS_PER_RUN = 1024


def compact(table: LakeTable, target_bytes: int = TARGET_FILE_BYTES) -> Commit | None:
    """Compact files smaller than half the target size and commit an ``OPTIMIZE`` version.

    Larger files are not rewritten. Returns ``None`` without committing if no partition has at least two small files.
    """
    base_commit = table.ledger.get()
    current_files = table.files_of(base_commit)
    small_files_df = current_files.files().filter(F.col("_size") * 2 < target_bytes)
    small_files_df = small_files_df.select(
        "_file",
        F.struct(F.lit(0), *map(quote_identifier, base_commit.partition_by)).alias(
            "partition"
        ),
    )
    candidates_df = small_files_df.join(
        small_files_df.groupBy("partition").count().filter("count > 1"),
        "partition",
        "left_semi",
    )
    files_to_compact, retained_files = current_files.split(
        [
            file
            for (file,) in candidates_df.select(
                relative_file_path(F.col("_file"))
            ).collect()
        ]
    )
    if not files_to_compact.num_files:
        return None
    load = Load.write(
        _repartition_for_compaction(files_to_compact, target_bytes),
        table.data_folder,
        base_commit.partition_by,
    )
    metrics = {
        "files_removed": files_to_compact.num_files,
        "files_added": load.files.num_files,
    }
    return table.commit(
        base_commit,
        retained_files + load.files,
        "OPTIMIZE",
        "Rewrite",
        0,
        metrics=metrics,
        rewritten_rows=load.num_rows,
    )


def _repartition_for_compaction(files: FileSet, target_bytes: int) -> DataFrame:
    """Distribute each partition's rows across one task per output file, so that skewed partitions are split."""
    partition_columns = [quote_identifier(name) for name in files.partition_by]
    file_counts_df = (
        files.files()
        .groupBy(partition_columns)
        .agg(target_file_count(F.sum("_size"), target_bytes).alias("_slots"))
    )
    num_partitions, num_tasks = file_counts_df.agg(
        F.count("*"), F.sum("_slots")
    ).first()
    if num_partitions in (1, num_tasks):
        df = files.located_rows().withColumn(
            "_slots", F.lit(num_tasks // num_partitions)
        )
    else:
        df = Lookup.of(file_counts_df, files.partition_by).join(files.located_rows())
    first_task = F.pmod(F.xxhash64(F.lit(0), *partition_columns), F.lit(num_tasks))
    salt = F.pmod(
        F.xxhash64("_file", F.floor(F.col("_row_index") / _ROWS_PER_RUN)), "_slots"
    )
    assigned_df = df.select(
        *map(quote_identifier, files.schema.names),
        ((first_task + salt) % num_tasks).cast("int").alias("_task")
    )
    return assigned_df.repartitionById(num_tasks, "_task").drop("_task")
