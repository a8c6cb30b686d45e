"""Create, append to, overwrite, restore and read a versioned table."""

import json
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift import storage
from lakeshift.errors import (
    TableExistsError,
    UnknownVersionError,
    VersionUnavailableError,
)
from lakeshift.functions.dates import to_epoch_ms, from_epoch_ms
from lakeshift.functions.names import column
from lakeshift.lake.file_set import FileSet, Load
from lakeshift.lake.ledger import Commit, Ledger
from lakeshift.logs.actions import LOG_FOLDER
from lakeshift.operators.columns import align_to_schema
from lakeshift.operators.ordering import limit_rows

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    return datetime.now(UTC)


class Batch(NamedTuple):
    """Identifier for one batch of a restartable job. Batch numbers increase within a job."""

    job: str
    number: int


class LakeTable:
    """A versioned table at ``path``, with data files in ``data/`` and the commit log in ``ledger/``."""

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, clock: Clock = utc_now
    ) -> None:
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.ledger = Ledger(self.path)
        self.data_folder = self.ledger.data_folder
        self.clock = clock

    def exists(self) -> bool:
        return bool(self.ledger.versions())

    @property
    def version(self) -> int:
        return self.ledger.get().version

    @property
    def partition_by(self) -> list[str]:
        return self.ledger.get().partition_by

    def read(
        self, version: int | None = None, row_limit: int | None = None
    ) -> DataFrame:
        """Read a snapshot of a version, defaulting to the latest. Later commits do not change the result."""
        return limit_rows(self.files_of(self.ledger.get(version)).rows(), row_limit)

    def is_stored(self, version: int) -> bool:
        """Return whether all data files of a version still exist."""
        try:
            self.read(version)
        except VersionUnavailableError:
            return False
        return True

    def version_at(self, timestamp: datetime) -> int:
        """Return the table version as of a timestamp."""
        version = self.ledger.version_at(to_epoch_ms(timestamp))
        if version is None:
            raise UnknownVersionError(f"{self.path} had no version at {timestamp}")
        return version

    def history(self, limit: int | None = None) -> DataFrame:
        """Return the commit history, one row per version, optionally only the latest ``limit`` versions."""
        commits_df = self.ledger.records(self.spark).select(
            F.col("version").alias("commit_version"),
            from_epoch_ms(F.col("committed_ms")).alias("committed_at"),
            "operation",
            F.col("mode").alias("write_mode"),
            "partition_by",
            F.aggregate(
                F.map_values("loads"), F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ).alias("num_files"),
            "added_rows",
            "rewritten_rows",
            "progress",
            "metrics",
        )
        return limit_rows(commits_df, limit, [F.desc("commit_version")])

    def last_batch(self, job: str) -> int | None:
        """Return the highest batch number that a job has committed to this table."""
        latest = self.ledger.latest()
        return latest.progress.get(job) if latest else None

    def has_applied(self, batch: Batch) -> bool:
        last_batch_number = self.last_batch(batch.job)
        return last_batch_number is not None and last_batch_number >= batch.number

    def create(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> Commit:
        """Write version 0, failing if the table exists. For upsert targets, set ``cluster_by`` to the upsert keys."""
        if self.exists():
            raise TableExistsError(f"A table already exists at {self.path}")
        load = self.write_load(df, partition_by, cluster_by)
        return self.commit(None, load.files, "WRITE", "ErrorIfExists", load.num_rows)

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        batch: Batch | None = None,
    ) -> Commit:
        """Replace all rows and the schema. ``df`` may be derived from this table.

        Unless ``partition_by`` is given, the table keeps the partition columns that are still present in ``df``.
        """
        base = self.ledger.latest()
        if partition_by is None:
            partition_by = (
                [name for name in base.partition_by if name in df.columns]
                if base
                else []
            )
        load = self.write_load(df, partition_by)
        return self.commit(base, load.files, "WRITE", "Overwrite", load.num_rows, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> Commit:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        base = self.ledger.latest()
        if base is None:
            load = self.write_load(df, ())
            return self.commit(
                None, load.files, "WRITE", "Append", load.num_rows, batch
            )
        existing_files = self.files_of(base)
        load = self.write_load(
            align_to_schema(df, existing_files.schema), base.partition_by
        )
        return self.commit(
            base, existing_files + load.files, "WRITE", "Append", load.num_rows, batch
        )

    def write(self, df: DataFrame, mode: str) -> Commit:
        """Write ``df`` in the given mode: ``create``, ``append`` or ``overwrite``."""
        writers = {
            "create": self.create,
            "append": self.append,
            "overwrite": self.overwrite,
        }
        if mode not in writers:
            raise ValueError(
                f"The mode must be one of {', '.join(writers)}, not {mode!r}"
            )
        return writers[mode](df)

    def restore(self, version: int) -> Commit:
        """Restore an earlier version as a new commit. No data is copied."""
        if not self.is_stored(version):
            raise VersionUnavailableError(
                f"Version {version} of {self.path} is no longer stored"
            )
        files = self.files_of(self.ledger.get(version))
        return self.commit(
            self.ledger.get(),
            files,
            "RESTORE",
            "Overwrite",
            0,
            metrics={"restored": version},
        )

    def files_of(self, commit: Commit) -> FileSet:
        schema = StructType.fromJson(json.loads(commit.schema_json))
        return FileSet(
            self.spark,
            self.data_folder,
            schema,
            commit.partition_by,
            commit.loads,
            commit.superseded,
        )

    def write_load(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        cluster_by: Sequence[str] = (),
        num_ranges: int | None = None,
    ) -> Load:
        """Write data files without committing them.

        With ``cluster_by``, each file holds one sorted range of those columns. Unless ``num_ranges`` is given,
        Spark chooses the number of range partitions based on data size.
        """
        if storage.exists(f"{self.path}/{LOG_FOLDER}"):
            raise TableExistsError(
                f"{self.path} holds a log-based table, which is read-only; copy it first"
            )
        key_cols = [column(name) for name in [*partition_by, *cluster_by]]
        if cluster_by:
            df = (
                df.repartitionByRange(num_ranges, *key_cols)
                if num_ranges
                else df.repartitionByRange(*key_cols)
            )
        elif partition_by:
            # Rebalance so that small partitions get one file each and skewed partitions are split across tasks.
            df = df.hint("rebalance", *key_cols)
        return Load.write(df, self.data_folder, partition_by, cluster_by)

    def commit(
        self,
        base: Commit | None,
        files: FileSet,
        operation: str,
        mode: str,
        added_rows: int,
        batch: Batch | None = None,
        metrics: Mapping[str, int] | None = None,
        rewritten_rows: int = 0,
    ) -> Commit:
        """Commit ``files`` as the next version after ``base``."""
        commit = Commit(
            version=0,
            committed_ms=to_epoch_ms(self.clock()),
            operation=operation,
            mode=mode,
            schema_json=files.schema.json(),
            partition_by=list(files.partition_by),
            loads=dict(files.paths),
            superseded=list(files.superseded),
            added_rows=added_rows,
            rewritten_rows=rewritten_rows,
            progress={batch.job: batch.number} if batch else {},
            metrics=dict(metrics or {}),
        ).following(base)
        self.ledger.add(commit)
        return commit
