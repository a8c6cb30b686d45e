"""Access to a lake: a root folder with tables under ``Tables/`` and raw files under ``Files/``."""

import os
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift import storage
from lakeshift.frames import create_local_dataframe
from lakeshift.functions.paths import percent_decode
from lakeshift.functions.text import contains_any, starts_with_any
from lakeshift.lake.table import Clock, LakeTable, utc_now
from lakeshift.sources.logged_table import LoggedTable

# Matches the percent-encoding of / \ : and control characters, and of a % that precedes one of those codes.
_ESCAPE_CODE_PATTERN = "(?:25)*(?:2F|5C|3A|[01][0-9A-F])"


def encode_table_name(table_name: str) -> str:
    """Encode a table name as a single path segment, percent-encoding characters that are unsafe in paths."""
    if table_name in ("", ".", ".."):
        raise ValueError(f"{table_name!r} is not a table name")
    return re.sub(
        rf"[/\\:\x00-\x1f]|%(?={_ESCAPE_CODE_PATTERN})",
        lambda match: f"%{ord(match[0]):02X}",
        table_name,
    )


def decode_table_name(folder: str) -> str:
    """Reverse ``encode_table_name``, preserving any other ``%`` in externally created folder names."""
    return re.sub(f"%{_ESCAPE_CODE_PATTERN}", lambda match: unquote(match[0]), folder)


def decode_table_name_column(folder: Column) -> Column:
    """Decode a column of folder names using the same rules as ``decode_table_name``."""
    return percent_decode(
        F.regexp_replace(folder, f"%(?!{_ESCAPE_CODE_PATTERN})", "%25")
    )


def build_name_filter(
    names: Sequence[str] = (),
    contains: Sequence[str] = (),
    starts_with: Sequence[str] = (),
) -> Column:
    """Build a case-sensitive filter on exact table name, substring or prefix. With no criteria, all tables match."""
    if not (names or contains or starts_with):
        return F.lit(True)
    name = F.col("table_name")
    return (
        name.isin(list(names))
        | contains_any(name, contains)
        | starts_with_any(name, starts_with)
    )


class TableFolder:
    """A folder of tables. Any subfolder with a ledger or a commit log is treated as a table."""

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, clock: Clock = utc_now
    ) -> None:
        self.spark = spark
        self.tables_path = storage.qualify_path(spark, path)
        self.clock = clock

    def table(self, name: str) -> LakeTable:
        """Return the named table for reading and writing. It does not need to exist yet."""
        return LakeTable(
            self.spark, f"{self.tables_path}/{encode_table_name(name)}", self.clock
        )

    def source(self, name: str) -> LakeTable | LoggedTable:
        """Return the named table for reading, falling back to an existing log-based table."""
        table = self.table(name)
        logged_table = LoggedTable(self.spark, table.path)
        return logged_table if not table.exists() and logged_table.exists() else table

    def tables(self) -> DataFrame:
        """List each table's ``table_name`` and ``table_path`` (e.g. ``Tables/orders``)."""
        parent_name = self.tables_path.rpartition("/")[2]
        rows = [(name, f"{parent_name}/{name}") for name in self.table_names()]
        return create_local_dataframe(
            self.spark, rows, "table_name string, table_path string"
        )

    def table_names(self, predicate: Column | None = None) -> list[str]:
        """Return sorted table names, optionally filtered by a predicate on the columns of ``tables``."""
        if predicate is not None:
            return sorted(
                row.table_name for row in self.tables().filter(predicate).collect()
            )
        names = map(decode_table_name, storage.list_child_names(self.tables_path))
        return sorted(name for name in names if self.source(name).exists())


class Lake(TableFolder):
    """Provides access to a lake's tables and resolves other paths under its root."""

    def __init__(
        self, spark: SparkSession, root: str | os.PathLike, clock: Clock = utc_now
    ) -> None:
        self.root = storage.qualify_path(spark, root)
        super().__init__(spark, f"{self.root}/Tables", clock)

    def path(self, lake_path: str) -> str:
        """The full form of a path like ``Files/landing``, which must not leave the lake."""
        return f"{self.root}/{storage.normalize_relative_path(lake_path)}".rstrip("/")

    def folder(self, lake_path: str) -> TableFolder:
        """Return the ``TableFolder`` at a path within the lake, such as ``Files/exports``."""
        path = self.path(lake_path)
        return (
            self
            if path == self.tables_path
            else TableFolder(self.spark, path, self.clock)
        )
