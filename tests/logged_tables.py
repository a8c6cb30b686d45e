"""Helpers for building Delta transaction log actions and data files."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakeshift.functions.dates import to_epoch_ms
from tests.helpers import write_tree


def add(
    path: str,
    size: int | None = 10,
    day: int = 1,
    values: dict | None = None,
    **stats: object,
) -> dict:
    file_metadata = {
        "size": size,
        "modificationTime": to_epoch_ms(datetime(2024, 1, day)),
        "stats": json.dumps(stats),
    }
    return {"add": {"path": path, "partitionValues": values or {}, **file_metadata}}


def remove(path: str, month: int | None = 1) -> dict:
    return {
        "remove": {
            "path": path,
            "deletionTimestamp": month and to_epoch_ms(datetime(2024, month, 28)),
        }
    }


def commit_info(month: int, operation: str = "WRITE") -> dict:
    return {
        "commitInfo": {
            "timestamp": to_epoch_ms(datetime(2024, month, 1)),
            "operation": operation,
        }
    }


def metadata(*fields: tuple[str, object], partitions: list[str] | None = None) -> dict:
    schema_fields = [
        {"name": name, "type": data_type, "nullable": True, "metadata": {}}
        for name, data_type in fields
    ]
    schema = json.dumps({"type": "struct", "fields": schema_fields})
    return {"metaData": {"schemaString": schema, "partitionColumns": partitions}}


def write_table(
    table_path: Path,
    commits: Sequence[list[dict]],
    files: Mapping[str, dict[str, list]],
) -> Path:
    """Write a Delta table with the given commits and Parquet files, using one row group per row."""
    for version, actions in enumerate(commits):
        text = "".join(json.dumps(action) + "\n" for action in actions)
        write_tree(table_path, {f"_delta_log/{version:020d}.json": text.encode()})
    for path, columns in files.items():
        (table_path / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), table_path / path, row_group_size=1)
    return table_path
