"""Read lines from the listed files, splitting large files across tasks by byte range.

Spark's text reader skips names that start with ``_`` or ``.``, and strips a leading byte-order mark (BOM).
This reader opens exactly the given files and preserves every byte except line endings.
"""

import io
import math
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift import storage
from lakeshift.sources.file_tree import SPLIT_COLUMNS, Batches, plan_file_splits

# Files with these extensions are not splittable; each is decompressed by a single task.
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
_BLOCK_BYTES = 1024 * 1024


def with_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per ``line`` of the files described by ``source`` and ``size_bytes``.

    Lines end with LF or CRLF. ``line_no`` increases monotonically within a file but is not consecutive.
    """
    is_compressed = F.substring_index("source", ".", -1).isin(list(_CODECS))
    schema = StructType(
        [*files_df.schema, *StructType.fromDDL("line_no bigint, line binary")]
    )
    lines_df = plan_file_splits(files_df, splittable=~is_compressed).mapInArrow(
        _read_splits, schema
    )
    line = F.col("line")
    stripped_line = F.when(
        F.endswith(line, F.lit(b"\r")), F.substr(line, F.lit(1), F.length(line) - 1)
    ).otherwise(line)
    return lines_df.withColumn("line", stripped_line.cast("string"))


def _read_splits(batches: Batches) -> Batches:
    for batch in batches:
        files = batch.drop_columns(SPLIT_COLUMNS)
        for row_index, split in enumerate(
            batch.select(["source", "size_bytes", *SPLIT_COLUMNS]).to_pylist()
        ):
            for offset, block in _read_line_blocks(**split):
                lines = pc.split_pattern(
                    pa.array([block.removesuffix(b"\n")]), "\n"
                ).flatten()
                file_metadata = files.take(np.full(len(lines), row_index))
                line_numbers = pa.array(offset + np.arange(len(lines)))
                yield file_metadata.append_column(
                    "line_no", line_numbers
                ).append_column("line", lines)


def _read_line_blocks(
    source: str, size_bytes: int, piece: int, pieces: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(byte offset, block)`` pairs containing the complete lines that start within one file split."""
    offset = size_bytes * piece // pieces
    end_offset = size_bytes * (piece + 1) // pieces if piece + 1 < pieces else math.inf
    with _open_decompressed(source) as stream:
        if offset:
            stream.seek(offset - 1)
            offset += len(stream.readline()) - 1
        while offset < end_offset and (
            block := stream.read(min(_BLOCK_BYTES, end_offset - offset))
        ):
            if not block.endswith(b"\n"):
                block += stream.readline()
            yield offset, block
            offset += len(block)


def _open_decompressed(source: str) -> BinaryIO:
    stream = storage.open_seekable(source)
    codec = _CODECS.get(source.rpartition(".")[2])
    return io.BufferedReader(
        pa.CompressedInputStream(stream, codec) if codec else stream
    )
