"""Read exactly the Parquet files listed in a DataFrame, regardless of their names or number.

Spark's built-in reader needs the list of paths on the driver, and skips names that start with ``_`` or
``.``. This reader keeps the paths distributed and splits large files across tasks by row group.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeshift import storage, workspace
from lakeshift.sources.file_tree import (
    SPLIT_COLUMNS,
    Batches,
    plan_file_splits,
    map_files,
)

_ROWS_PER_BATCH = 10_000
_FOOTER_CHECK_SCHEMA = pa.schema({"size_bytes": pa.int64(), "problem": pa.string()})


def with_footers(files_df: DataFrame) -> DataFrame:
    """Eagerly validate each ``source`` file's footer, adding ``size_bytes`` and ``problem`` (null for valid files)."""
    return workspace.materialize(
        map_files(files_df, "size_bytes bigint, problem string", _check_footers)
    )


def read_rows(
    files_df: DataFrame,
    schema: StructType,
    constants: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read all rows of the files described by ``source`` and ``size_bytes``. An unreadable file fails the job.

    Only the columns in ``schema`` are read. Names are matched case-insensitively, and missing columns are null.
    ``constants`` are expressions over ``files_df``, such as partition values. A non-null constant overrides its column.
    """
    schema, constants = schema.toNullable(), constants or {}
    constant_fields = {
        f"constant_{index}": field
        for index, field in enumerate(schema)
        if field.name in constants
    }
    constant_columns = [
        constants[field.name].cast(field.dataType).alias(alias)
        for alias, field in constant_fields.items()
    ]
    splits_df = plan_file_splits(
        files_df.select("source", "size_bytes", *constant_columns)
    )
    return splits_df.mapInArrow(partial(_read_splits, to_arrow_schema(schema)), schema)


def _check_footers(batches: Batches) -> Batches:
    for batch in batches:
        results = pa.RecordBatch.from_pylist(
            list(map(_check_footer, batch["source"].to_pylist())), _FOOTER_CHECK_SCHEMA
        )
        yield pa.record_batch(
            batch.columns + results.columns, batch.column_names + results.column_names
        )


def _check_footer(source: str) -> dict:
    if not (file_info := storage.info(source)).is_file:
        return {"problem": "data files are no longer stored"}
    try:
        storage.parquet_row_count(source)
    except pa.ArrowInvalid:
        return {"size_bytes": file_info.size, "problem": "a data file is damaged"}
    return {"size_bytes": file_info.size}


def _read_splits(schema: pa.Schema, batches: Batches) -> Batches:
    for batch in batches:
        aliases = {
            field.name: f"constant_{index}" for index, field in enumerate(schema)
        }
        constant_columns = {
            name: batch[alias]
            for name, alias in aliases.items()
            if alias in batch.column_names
        }
        for row_index, split in enumerate(
            batch.select(["source", *SPLIT_COLUMNS]).to_pylist()
        ):
            constants = {
                name: values[row_index]
                for name, values in constant_columns.items()
                if values[row_index].is_valid
            }
            yield from _read_split(schema, constants, **split)


def _read_split(
    schema: pa.Schema,
    constants: Mapping[str, pa.Scalar],
    source: str,
    piece: int,
    pieces: int,
) -> Iterator[pa.RecordBatch]:
    with storage.open_seekable(source) as stream:
        parquet_file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
        file_columns = parquet_file.schema_arrow.names
        columns_by_lowercase = {name.lower(): name for name in file_columns}
        physical_names = {
            name: name if name in file_columns else columns_by_lowercase[name.lower()]
            for name in schema.names
            if name.lower() in columns_by_lowercase and name not in constants
        }

        def resolve_column(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
            if field.name in physical_names:
                return batch[physical_names[field.name]].cast(field.type)
            if field.name in constants:
                return pa.repeat(constants[field.name].cast(field.type), batch.num_rows)
            return pa.nulls(batch.num_rows, field.type)

        for row_group in range(piece, parquet_file.num_row_groups, pieces):
            for batch in parquet_file.iter_batches(
                _ROWS_PER_BATCH,
                [row_group],
                list(physical_names.values()),
                use_threads=False,
            ):
                yield pa.record_batch(
                    [resolve_column(batch, field) for field in schema], schema=schema
                )
