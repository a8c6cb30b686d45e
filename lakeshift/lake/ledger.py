"""Table commit log, stored as one small JSON record per version in ``<table>/ledger/``.

Data becomes visible only once a commit references it, so an interrupted write is never read and needs no
cleanup. A table supports one writer at a time.
"""

import json
import re
from bisect import bisect_right
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lakeshift import storage
from lakeshift.errors import (
    ConcurrentWriteError,
    TableNotFoundError,
    UnknownVersionError,
    UnreadableLogError,
)

LEDGER_FOLDER = "ledger"
RECORD_SCHEMA = """
    version bigint, committed_ms bigint, operation string, mode string, partition_by array<string>,
    loads map<string, bigint>, superseded array<string>, added_rows bigint, rewritten_rows bigint,
    progress map<string, bigint>, metrics map<string, bigint>
"""

_RECORD_NAME_PATTERN = re.compile(r"[0-9]{20}\.json")


@dataclass(frozen=True)
class Commit:
    """Metadata needed to read one table version.

    ``loads`` maps each data folder to its file count, excluding ``superseded`` files.
    ``added_rows`` counts newly inserted rows, and ``rewritten_rows`` counts rows that replaced existing ones.
    ``progress`` holds the last batch applied by each restartable job and is committed atomically with the data.
    """

    version: int
    committed_ms: int
    operation: str
    mode: str
    schema_json: str
    partition_by: list[str]
    loads: dict[str, int]
    superseded: list[str] = field(default_factory=list)
    added_rows: int = 0
    rewritten_rows: int = 0
    progress: dict[str, int] = field(default_factory=dict)
    metrics: dict[str, int] = field(default_factory=dict)

    def following(self, base: Self | None) -> Self:
        """Return this commit as the version after ``base``, with a non-decreasing timestamp and merged progress."""
        if base is None:
            return replace(self, version=0)
        return replace(
            self,
            version=base.version + 1,
            committed_ms=max(self.committed_ms, base.committed_ms),
            progress=base.progress | self.progress,
        )


class Ledger:
    def __init__(self, table_path: str) -> None:
        self.table_path = table_path
        self.folder = f"{table_path}/{LEDGER_FOLDER}"
        self.data_folder = f"{table_path}/data"

    def versions(self) -> list[int]:
        return [
            int(name[:20])
            for name in storage.list_child_names(self.folder)
            if _RECORD_NAME_PATTERN.fullmatch(name)
        ]

    def latest(self) -> Commit | None:
        versions = self.versions()
        return self.get(versions[-1]) if versions else None

    def get(self, version: int | None = None) -> Commit:
        """Return the commit for a version, defaulting to the latest."""
        if version is None:
            latest = self.latest()
            if latest is None:
                raise TableNotFoundError(f"There is no table at {self.table_path}")
            return latest
        try:
            return Commit(**json.loads(storage.read_bytes(self.record_path(version))))
        except FileNotFoundError:
            raise UnknownVersionError(
                f"{self.table_path} has no version {version}"
            ) from None
        except (TypeError, ValueError) as error:
            raise UnreadableLogError(
                f"The record of version {version} of {self.table_path} is damaged"
            ) from error

    def version_at(self, timestamp_ms: int) -> int | None:
        """Return the version as of a timestamp, if any. Commit times never decrease, which allows binary search."""
        versions = self.versions()
        num_committed = bisect_right(
            versions, timestamp_ms, key=lambda version: self.get(version).committed_ms
        )
        return versions[num_committed - 1] if num_committed else None

    def add(self, commit: Commit) -> None:
        """Write a commit or raise on a conflict. Detection is only as reliable as ``storage.create_text``."""
        try:
            storage.create_text(
                self.record_path(commit.version), json.dumps(asdict(commit)) + "\n"
            )
        except FileExistsError:
            message = f"Another writer committed version {commit.version} of {self.table_path} first"
            raise ConcurrentWriteError(message) from None

    def record_path(self, version: int) -> str:
        return f"{self.folder}/{version:020d}.json"

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all commit records, one row per version."""
        if not self.versions():
            raise TableNotFoundError(f"There is no table at {self.table_path}")
        return spark.read.json(
            storage.escape_glob(self.folder), RECORD_SCHEMA, mode="FAILFAST"
        )
