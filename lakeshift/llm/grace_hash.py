"""Grace hash aggregation: group a task's records by their full ``content`` key within a fixed memory budget.

Records are rows of Arrow batches. The caller defines the aggregation through ``merge``, which receives a batch
and a group ID for each row, and returns one row per group.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lakeshift import storage
from lakeshift.llm import arrays

FAN_OUT = 16

MergeFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]

_EMPTY_SLOT = -1


def assign_group_ids(keys: pa.Array) -> np.ndarray:
    """Return a group ID for each key: the index of one representative of all keys equal to it.

    Uses an open-addressing hash table with vectorized linear probing. Hashes only select slots and avoid
    unnecessary comparisons; keys are compared byte for byte.
    """
    hashes = _hash_contents(keys, seed=0)
    hash_table = np.full(2 * len(keys) + 1, _EMPTY_SLOT)
    group_ids = np.empty(len(keys), np.int64)
    pending = np.arange(len(keys))
    slots = (hashes % len(hash_table)).astype(np.int64)
    while len(pending):
        is_empty = hash_table[slots] == _EMPTY_SLOT
        hash_table[slots[is_empty]] = pending[is_empty]
        entries = hash_table[slots]
        is_resolved = entries == pending
        same_hash = ~is_resolved & (hashes[entries] == hashes[pending])
        is_resolved[same_hash] = pc.equal(
            keys.take(entries[same_hash]), keys.take(pending[same_hash])
        )
        group_ids[pending[is_resolved]] = entries[is_resolved]
        pending = pending[~is_resolved]
        slots = (slots[~is_resolved] + 1) % len(hash_table)
    return group_ids


def combine(
    batches: Iterable[pa.RecordBatch], merge: MergeFunction, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Partially aggregate records in memory. The same key may be emitted once per buffer flush."""
    buffer, buffer_bytes = [], 0
    for chunk in (
        chunk for batch in batches for chunk in _pieces(batch, memory_bytes // 4)
    ):
        buffer.append(chunk)
        buffer_bytes += chunk.nbytes
        if buffer_bytes >= memory_bytes:
            yield _merge_batches(buffer, merge)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _merge_batches(buffer, merge)


def group(
    batches: Iterable[pa.RecordBatch],
    merge: MergeFunction,
    memory_bytes: int,
    spill_path: str,
    depth: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Fully aggregate records into one row per key.

    If the records exceed the memory budget, they are hash-partitioned into spill files, and each file is grouped
    recursively with a different seed. A single key is never spilled on its own, so the recursion terminates.
    """
    runs = combine(batches, merge, memory_bytes // 2)
    buffer = []
    for run in runs:
        buffer = [_merge_batches([*buffer, run], merge) if buffer else run]
        if buffer[0].nbytes > memory_bytes and buffer[0].num_rows > 1:
            break
    else:
        yield from buffer
        return
    paths = [f"{spill_path}-{bucket}" for bucket in range(FAN_OUT)]
    _spill(chain(buffer, runs), run.schema, paths, seed=depth)
    del buffer, run
    for path in paths:
        with storage.open_input(path) as file:
            yield from group(
                pa.ipc.open_stream(file), merge, memory_bytes, path, depth + 1
            )


def _merge_batches(
    batches: list[pa.RecordBatch], merge: MergeFunction
) -> pa.RecordBatch:
    records = pa.concat_batches(batches)
    return merge(records, assign_group_ids(records["content"]))


def _pieces(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:stop]
        for start, stop in arrays.iter_row_ranges(
            arrays.unpack_texts(batch["content"])[1], chunk_bytes
        )
    )


def _spill(
    runs: Iterable[pa.RecordBatch], schema: pa.Schema, paths: list[str], seed: int
) -> None:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with ExitStack() as stack:
        files = [stack.enter_context(storage.open_output(path)) for path in paths]
        writers = [
            stack.enter_context(pa.ipc.new_stream(file, schema, options=options))
            for file in files
        ]
        for run in runs:
            buckets = _hash_contents(run["content"], seed) % len(paths)
            for bucket in np.unique(buckets):
                writers[bucket].write_batch(run.filter(buckets == bucket))


def _hash_contents(contents: pa.Array, seed: int) -> np.ndarray:
    data, offsets = arrays.unpack_texts(contents)
    return np.array(
        [
            xxh3_64_intdigest(data[start:stop], seed)
            for start, stop in pairwise(offsets)
        ],
        np.uint64,
    )
