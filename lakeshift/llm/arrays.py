"""Process text columns as flat NumPy arrays, in chunks of bounded byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshift.llm.documents import sanitize_text

CHUNK_BYTES = 1 << 20
WINDOW_BYTES = 8

# Character classes. LETTER and MARK count as word characters.
OTHER, SPACE, NUMBER, LETTER, MARK = range(5)
_UNICODE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized function to a text column in chunks. ``func`` never receives nulls or an empty chunk."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_chunks(texts, chunk_bytes))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter or expression using its result.
    return apply_in_chunks.asNondeterministic()(sanitize_text(text))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``chunk_bytes`` bytes. An oversized text gets its own slice."""
    for start, stop in iter_row_ranges(unpack_texts(texts)[1], chunk_bytes):
        yield texts[start:stop]
    # Workers are reused, so Arrow's memory pool would otherwise hold this memory through all later tasks.
    pa.default_memory_pool().release_unused()


def iter_row_ranges(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges, each with at most ``max_values`` values or a single oversized row."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, stop
        start = stop


def unpack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_texts(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of ``unpack_texts``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def segmented_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given lengths. Empty segments sum to zero."""
    non_empty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    sums = np.zeros((len(lengths), *non_empty_sums.shape[1:]), non_empty_sums.dtype)
    sums[lengths > 0] = non_empty_sums
    return sums


def iter_byte_windows(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sliding window for each byte and the window count per text, ``chunk_bytes`` bytes at a time.

    A window is a 64-bit integer with the current byte in the lowest position and the seven preceding bytes above
    it, so its lowest ``n`` bytes form an n-gram. Windows are zero-padded at the start of each text.
    """
    data, offsets = unpack_texts(texts)
    padded = np.concatenate([np.zeros(WINDOW_BYTES - 1, np.uint8), data])
    for start in range(0, len(data), chunk_bytes):
        stop = min(start + chunk_bytes, len(data))
        windows = np.ndarray(stop - start, ">u8", padded, start, strides=(1,)).astype(
            np.uint64
        )
        for width in range(1, WINDOW_BYTES):
            pos = offsets[:-1] + width - 1
            windows[
                pos[(start <= pos) & (pos < np.minimum(offsets[1:], stop))] - start
            ] &= ngram_mask(width)
        yield windows, np.diff(np.clip(offsets, start, stop))


def ngram_mask(num_bytes: int) -> np.uint64:
    """Return the bit mask that extracts an n-gram of ``num_bytes`` bytes from a window."""
    return np.uint64((1 << 8 * num_bytes) - 1)


def hash_to_buckets(values: np.ndarray, salt: int, bits: int) -> np.ndarray:
    """Map 64-bit values to buckets by multiplicative hashing, using a different multiplier for each salt."""
    multiplier = np.uint64(pow(0x9E3779B97F4A7C15, salt + 1, 1 << 64))
    return (values * multiplier >> np.uint64(64 - bits)).view(np.int64)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    classes = _classify_characters(pa.array([chr(code) for code in range(128)])).take(
        data, mode="clip"
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    is_lead_byte = data[non_ascii] >= 0xC0
    chars = pack_texts(
        data[non_ascii], np.append(np.flatnonzero(is_lead_byte), len(non_ascii))
    ).dictionary_encode()
    classes[non_ascii] = _classify_characters(chars.dictionary)[
        chars.indices.to_numpy()
    ][np.cumsum(is_lead_byte) - 1]
    return classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    masks = {
        SPACE: pc.match_substring_regex(characters, _UNICODE_SPACE),
        NUMBER: pc.utf8_is_numeric(characters),
        LETTER: pc.utf8_is_alpha(characters),
        MARK: pc.match_substring_regex(characters, r"\p{M}"),
    }
    return np.select(
        [np.asarray(mask, bool) for mask in masks.values()], list(masks), OTHER
    ).astype(np.uint8)


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase each text, drop leading non-word characters and collapse other non-word runs to a single space."""
    data, offsets = unpack_texts(pc.utf8_lower(texts))
    in_word = classify_bytes(data) >= LETTER
    follows_word = np.append(False, in_word)
    follows_word[offsets] = False
    keep_mask = in_word | follows_word[:-1]
    return pack_texts(
        np.where(in_word, data, ord(" "))[keep_mask],
        lengths_to_offsets(segmented_sum(keep_mask, np.diff(offsets))),
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return each word's row index and the words, in order."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return pc.list_parent_indices(word_lists).filter(
        is_non_empty
    ).to_numpy(), words.filter(is_non_empty)


def count_pairs(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row index, code) pairs and their counts."""
    pairs, counts = np.unique(
        row_indices.astype(np.int64) << 32 | codes, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def group_values_by_row(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.Array:
    """Group values into one list per row. Values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=row_count)), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
