"""Subsets of a table's data files, such as a version, a single load or the files replaced by a rewrite."""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeshift import storage, workspace
from lakeshift.errors import VersionUnavailableError
from lakeshift.frames import create_local_dataframe
from lakeshift.functions.names import column, quote_identifier
from lakeshift.functions.paths import percent_decode

LOAD_COLUMN = "_load"
LOAD_PREFIX = f"{LOAD_COLUMN}="
# Placeholder for null in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Percent-encoded in partition folder names: special path characters, and a leading . or _ that would hide the folder.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""\A[._]|[\x00-\x1f\x7f"#%'*/:=?\[\\\]^{]""")

# Maps each metadata column a scan can expose to its field in Spark's file metadata.
_FILE_METADATA_FIELDS = {
    "_file": StructField("file_path", StringType()),
    "_size": StructField("file_size", LongType()),
    "_row_index": StructField("row_index", LongType()),
}
RESERVED_NAMES = frozenset([LOAD_COLUMN, "_metadata", *_FILE_METADATA_FIELDS])


def relative_file_path(file_uri: Column) -> Column:
    """Convert a ``_metadata.file_path`` URI to a path relative to the table's data folder."""
    return F.concat(
        F.lit(LOAD_PREFIX),
        percent_decode(F.substring_index(file_uri, f"/{LOAD_PREFIX}", -1)),
    )


def extract_load_name(relative_path: Column) -> Column:
    return F.substring_index(relative_path, "/", 1)


def format_partition_folders(
    partition_values: Iterable[tuple[str, str | None]],
) -> list[str]:
    """Format name/value pairs as escaped ``column=value`` folder names for Spark's partition discovery."""

    def escape(text: str) -> str:
        return _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", text
        )

    return [
        f"{escape(name)}={escape(value) if value else NULL_PARTITION}"
        for name, value in partition_values
    ]


@dataclass(frozen=True)
class FileSet:
    """The data files at ``paths`` under ``folder``, excluding ``superseded`` files.

    Each path is a whole load or a single file and maps to its file count in the set. Only rewritten files are
    listed individually, so the metadata scales with the changes rather than with the table size.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: Sequence[str]
    paths: Mapping[str, int]
    superseded: Sequence[str] = ()

    @property
    def num_files(self) -> int:
        return sum(self.paths.values())

    def __add__(self, other: Self) -> Self:
        return replace(
            self,
            paths={**self.paths, **other.paths},
            superseded=[*self.superseded, *other.superseded],
        )

    def rows(self) -> DataFrame:
        """Read the rows using the stored column names, types and order."""
        return self._read(self.schema, [])

    def located_rows(self) -> DataFrame:
        """Read the rows with the ``_file``, ``_size`` and ``_row_index`` file metadata columns."""
        return self._read(self.schema, list(_FILE_METADATA_FIELDS))

    def files(self) -> DataFrame:
        """List each file's partition values, ``_file`` and ``_size`` without opening it."""
        folders = F.split(relative_file_path(F.col("_file")), "/")

        def parse_partition_value(depth: int, name: str) -> Column:
            encoded_value = F.nullif(
                F.substring_index(folders[depth], "=", -1), F.lit(NULL_PARTITION)
            )
            return (
                percent_decode(encoded_value)
                .cast(self.schema[name].dataType)
                .alias(name)
            )

        partition_values = [
            parse_partition_value(depth, name)
            for depth, name in enumerate(self.partition_by, 1)
        ]
        return self._read(StructType(), ["_file", "_size"]).select(
            *partition_values, "_file", "_size"
        )

    def split(self, files: Collection[str]) -> tuple[Self, Self]:
        """Split a set of loads into ``files`` (distinct paths from ``relative_file_path``) and the remaining files."""
        counts = Counter(map(_load_name, files))
        remaining_paths = {
            load: count - counts[load]
            for load, count in self.paths.items()
            if count > counts[load]
        }
        superseded = sorted(
            file
            for file in [*self.superseded, *files]
            if _load_name(file) in remaining_paths
        )
        whole_loads = (
            counts.keys()
            - remaining_paths.keys()
            - set(map(_load_name, self.superseded))
        )
        selected_paths = {load: counts[load] for load in whole_loads} | {
            file: 1 for file in files if _load_name(file) not in whole_loads
        }
        return replace(self, paths=selected_paths, superseded=()), replace(
            self, paths=remaining_paths, superseded=superseded
        )

    def _read(self, schema: StructType, metadata_columns: list[str]) -> DataFrame:
        if not self.num_files:
            metadata_fields = [
                StructField(name, _FILE_METADATA_FIELDS[name].dataType)
                for name in metadata_columns
            ]
            return create_local_dataframe(
                self.spark, [], StructType([*schema, *metadata_fields])
            )
        try:
            scan_df = self._scan(schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise self._unavailable() from error
        if (
            _count_listed_files(scan_df)
            - storage.count_files(self.folder, self.superseded)
            != self.num_files
        ):
            raise self._unavailable()
        if self.superseded:
            # Spark pushes file metadata filters down to the file listing, so superseded files are never opened.
            scan_df = scan_df.filter(
                ~relative_file_path(F.col("_metadata.file_path")).isin(
                    list(self.superseded)
                )
            )
        metadata_exprs = [
            f"_metadata.{_FILE_METADATA_FIELDS[name].name} AS {name}"
            for name in metadata_columns
        ]
        return scan_df.selectExpr(*map(quote_identifier, schema.names), *metadata_exprs)

    def _scan(self, schema: StructType) -> DataFrame:
        """Scan the paths as Parquet, or return one row per file if the schema is empty."""
        paths = [
            storage.escape_glob(f"{self.folder}/{path}")
            for path, count in self.paths.items()
            if count
        ]
        if not schema.names:
            return self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        read_schema = StructType([*schema, StructField(LOAD_COLUMN, StringType())])
        return self.spark.read.load(paths, "parquet", read_schema, basePath=self.folder)

    def _unavailable(self) -> VersionUnavailableError:
        return VersionUnavailableError(
            f"Data files of this version were vacuumed or lost from {self.folder}"
        )


class Load(NamedTuple):
    """Newly written data files that have not yet been committed to a table version."""

    files: FileSet
    num_rows: int

    @classmethod
    def write(
        cls,
        df: DataFrame,
        folder: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> Self:
        """Write a DataFrame without a shuffle, counting rows in the same pass. ``sort_by`` sorts within each file."""
        if reserved_names := RESERVED_NAMES.intersection(map(str.lower, df.columns)):
            raise ValueError(
                f"A table cannot have a column named {' or '.join(sorted(reserved_names))}"
            )
        load_path = workspace.allocate_folder(folder, LOAD_PREFIX)
        observation = Observation()
        validated_df = _reject_empty_partition_values(df, partition_by).observe(
            observation, F.count("*").alias("rows")
        )
        if sort_by:
            validated_df = validated_df.sortWithinPartitions(
                [column(name) for name in [*partition_by, *sort_by]]
            )
        validated_df.write.partitionBy(*partition_by).parquet(load_path)

        schema = StructType(
            [StructField(field.name, field.dataType) for field in df.schema]
        ).toNullable()
        listing_df = df.sparkSession.read.load(
            storage.escape_glob(load_path), "binaryFile", recursiveFileLookup=True
        )
        num_files = _count_listed_files(listing_df)
        paths = {load_path.rpartition("/")[2]: num_files} if num_files else {}
        return cls(
            FileSet(df.sparkSession, folder, schema, partition_by, paths),
            observation.get["rows"],
        )


def _count_listed_files(scan_df: DataFrame) -> int:
    """Count a scan's input files in the JVM, since ``DataFrame.inputFiles()`` would copy every path to Python."""
    return len(scan_df._jdf.inputFiles())


def _load_name(file: str) -> str:
    return file.partition("/")[0]


def _reject_empty_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Fail on empty-string partition values, which would otherwise silently become null in folder names."""

    def require_non_empty(name: str) -> Column:
        error_expr = F.raise_error(f"Partition column {name} holds empty text")
        return F.when(column(name) == "", error_expr).otherwise(column(name))

    string_columns = [
        name
        for name in partition_by
        if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: require_non_empty(name) for name in string_columns})
