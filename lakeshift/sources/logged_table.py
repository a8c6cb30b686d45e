"""Read an existing log-based (Delta) table from storage without a connector.

Only tables with a complete JSON log from version 0 and reader protocol 1 are supported. The log is the sole source
of truth for which files to read and their partition values. Access is read-only.
"""

import json
import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift import storage
from lakeshift.errors import (
    TableNotFoundError,
    UnknownVersionError,
    UnreadableLogError,
    VersionUnavailableError,
)
from lakeshift.logs.actions import (
    LOG_FOLDER,
    TABLE_KEY,
    data_file_path,
    get_latest_metadata,
    live_files,
    parse_actions,
    materialize_actions,
    typed_partition_values,
    validate_logs,
)
from lakeshift.logs.history import get_commit_history
from lakeshift.operators.ordering import limit_rows
from lakeshift.sources.parquet_files import read_rows, with_footers

_LOG_FILE_NAME = re.compile(r"[0-9]{20}\.json")
_IDS_PER_TASK = 2**33
_METADATA_COLUMNS = ("schema_string", "partition_columns")


class LoggedTable:
    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.log_folder = f"{self.path}/{LOG_FOLDER}"

    def exists(self) -> bool:
        return any(
            _LOG_FILE_NAME.fullmatch(name)
            for name in storage.list_child_names(self.log_folder)
        )

    @property
    def partition_by(self) -> list[str]:
        return (
            self._metadata(
                parse_actions(self.log_lines(), "metaData")
            ).partition_columns
            or []
        )

    def log_lines(self) -> DataFrame:
        """Return the commit log lines in the schema that the ``lakeshift.logs`` jobs expect."""
        if not self.exists():
            raise TableNotFoundError(f"There is no commit log at {self.path}")
        lines_df = self.spark.read.text(
            storage.escape_glob(self.log_folder), pathGlobFilter="[0-9]" * 20 + ".json"
        )
        parent, _, table_name = self.path.rpartition("/")
        # Large commits are read in blocks. A task has fewer lines than a block has bytes, so this preserves log order.
        line_no = (
            F.col("_metadata.file_block_start")
            + F.monotonically_increasing_id() % _IDS_PER_TASK
        )
        return lines_df.filter(F.col("value") != "").select(
            F.lit(parent).alias("lake_id"),
            F.lit(table_name).alias("table_name"),
            F.substring("_metadata.file_name", 1, 20)
            .cast("bigint")
            .alias("commit_version"),
            line_no.alias("line_no"),
            F.col("value").alias("action_json"),
        )

    def history(self, limit: int | None = None) -> DataFrame:
        """Return one row per version, optionally only the latest ``limit`` versions."""
        return limit_rows(
            get_commit_history(self.log_lines()).drop(*TABLE_KEY),
            limit,
            [F.desc("commit_version")],
        )

    def read(
        self,
        version: int | None = None,
        row_limit: int | None = None,
        columns: Sequence[str] = (),
        partitions: Column | None = None,
    ) -> DataFrame:
        """Read the snapshot at ``version`` (the latest by default), using the schema logged for that version.

        Use ``columns`` for column pruning and ``partitions``, a predicate on the partition columns, for partition
        pruning. Filters on the result are not pushed down. The read fails if a required file is missing or corrupt.
        """
        actions_df = self._sound_actions(version)
        metadata = self._metadata(actions_df)
        schema = StructType.fromJson(json.loads(metadata.schema_string))
        partition_values = typed_partition_values(
            field
            for field in schema
            if field.name in (metadata.partition_columns or [])
        )
        files_df = live_files(actions_df, "partition_values").select(
            data_file_path(F.lit(self.path)), "partition_values"
        )
        if partitions is not None:
            typed_partitions_df = files_df.select(
                F.struct("*").alias("_file"),
                *[value.alias(name) for name, value in partition_values.items()],
            )
            files_df = typed_partitions_df.filter(partitions).select("_file.*")
        files_df = with_footers(files_df)
        if invalid_file := files_df.filter(F.col("problem").isNotNull()).first():
            raise VersionUnavailableError(
                f"{self.path} cannot be read: {invalid_file.problem} ({invalid_file.source})"
            )
        read_schema = (
            StructType([schema[name] for name in columns]) if columns else schema
        )
        return limit_rows(read_rows(files_df, read_schema, partition_values), row_limit)

    def _sound_actions(self, version: int | None) -> DataFrame:
        lines_df = self.log_lines()
        if version is not None:
            lines_df = lines_df.filter(F.col("commit_version") <= version)
        actions_df = materialize_actions(
            lines_df, "is_metadata", "partition_values", *_METADATA_COLUMNS
        )
        validation = validate_logs(actions_df).first()
        if validation is None or version not in (None, validation.last_version):
            raise UnknownVersionError(f"{self.path} has no version {version or 0}")
        if validation.refusal:
            raise UnreadableLogError(
                f"{self.path} cannot be read: {validation.refusal}"
            )
        return actions_df

    def _metadata(self, actions_df: DataFrame) -> Row:
        metadata = get_latest_metadata(actions_df, *_METADATA_COLUMNS).first()
        if metadata is None or metadata.schema_string is None:
            raise UnreadableLogError(
                f"{self.path} cannot be read: its log holds no schema"
            )
        return metadata
