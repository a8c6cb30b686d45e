"""Scan existing lakes on storage into the three input DataFrames of the ``lakeshift.logs`` jobs.

Each DataFrame is a single distributed scan, regardless of the number of lakes and tables.
"""

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift import storage, workspace
from lakeshift.functions.paths import relative_to
from lakeshift.logs.actions import (
    FILE_KEY,
    TABLE_KEY,
    VERSION,
    data_file_path,
    live_files,
    materialize_actions,
    typed_partition_values,
)
from lakeshift.logs.listing import get_log_files
from lakeshift.logs.snapshots import (
    JobResult,
    build_accepted_tables_lookup,
    get_current_versions,
    with_rejection_reasons,
)
from lakeshift.sources.file_tree import list_tree
from lakeshift.sources.parquet_files import read_rows, with_footers
from lakeshift.sources.text_lines import with_lines


class LakeCollection:
    """A root folder with one subfolder per lake, named after its ``lake_id``.

    A table is any folder under a lake's ``Tables`` that has a commit log, so names can be nested, e.g. ``dbo/orders``.
    """

    def __init__(self, spark: SparkSession, root: str | os.PathLike) -> None:
        self.spark = spark
        self.root = storage.qualify_path(spark, root)

    @cached_property
    def listing(self) -> DataFrame:
        """Cached recursive listing of the files and folders in all lakes."""
        entries_df = list_tree(self.spark, self.root).filter(
            F.col("rel_path").contains("/")
        )
        lake_id = F.substring_index("rel_path", "/", 1)
        item_path = relative_to(F.col("rel_path"), lake_id)
        return entries_df.select(
            lake_id.alias("lake_id"), item_path.alias("item_path"), "*"
        ).drop("rel_path")

    def log_lines(self) -> DataFrame:
        """Return the lines of all commit logs. Executors read the listed files, and the result is materialized once."""
        return self._log_lines

    def current_rows(self, schema: StructType) -> JobResult:
        """Read the ``schema`` columns from each table's current snapshot, along with its ``commit_version``.

        Tables are never partially read: a table is rejected if its log is invalid or a live file is missing or corrupt.
        """
        versions_df = get_current_versions(self._actions)
        files_df = self._opened(
            build_accepted_tables_lookup(versions_df).join(
                live_files(self._actions, "partition_values"), "left_semi"
            )
        )
        tables_df = with_rejection_reasons(
            versions_df,
            files_df.groupBy(*TABLE_KEY).agg(F.min("problem").alias("reason")),
        )
        return JobResult(
            self._read(
                build_accepted_tables_lookup(tables_df).join(files_df), VERSION, schema
            ),
            tables_df,
        )

    def stored_rows(self, schema: StructType, superseded: bool = False) -> DataFrame:
        """Read the ``schema`` columns from each live file that still exists, along with its ``file_path``.

        Set ``superseded`` to include files that only earlier versions reference. A corrupt file fails the job.
        """
        actions_df = self._actions.filter("is_add") if superseded else self._actions
        files_df = self._opened(live_files(actions_df, "partition_values"))
        return self._read(
            files_df.filter(F.col("size_bytes").isNotNull()), FILE_KEY, schema
        )

    @cached_property
    def _log_lines(self) -> DataFrame:
        source = F.concat_ws("/", F.lit(self.root), "lake_id", "item_path").alias(
            "source"
        )
        lines_df = with_lines(
            get_log_files(self.listing).select(*VERSION, source, "size_bytes")
        ).filter(F.col("line") != "")
        return workspace.materialize(
            lines_df.select(*VERSION, "line_no", F.col("line").alias("action_json"))
        )

    @cached_property
    def _actions(self) -> DataFrame:
        return materialize_actions(self._log_lines, "partition_values")

    def _opened(self, files_df: DataFrame) -> DataFrame:
        table_path = F.concat_ws(
            "/", F.lit(self.root), "lake_id", F.lit("Tables"), "table_name"
        )
        return with_footers(
            files_df.select(*FILE_KEY, "partition_values", data_file_path(table_path))
        )

    def _read(
        self, files_df: DataFrame, key_columns: list[str], schema: StructType
    ) -> DataFrame:
        """Read the data files with partition values from the log. Columns missing from both log and file are null."""
        partition_names_df = files_df.select(
            F.explode(F.map_keys("partition_values")).alias("name")
        )
        partition_fields = [
            schema[name]
            for (name,) in partition_names_df.filter(F.col("name").isin(schema.names))
            .distinct()
            .collect()
        ]
        constants = typed_partition_values(partition_fields) | {
            name: F.col(name) for name in key_columns
        }
        return read_rows(
            files_df,
            StructType([*files_df.select(key_columns).schema, *schema]),
            constants,
        )
