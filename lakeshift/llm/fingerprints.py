"""Quartile bucket digests: short locality-sensitive fingerprints that are similar for similar texts.

Based on Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013), but the digests are not compatible
with TLSH. A digest has 68 hexadecimal digits:

- two for the text's length in bytes, on a logarithmic scale;
- one each for the first and second quartile of the bucket counts, as a ratio to the third, scaled to 0-15;
- 64 for the 128 buckets: two bits each, encoding the quartile of the bucket's count.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.llm import arrays

MAX_DISTANCE = 300

_BUCKET_BITS = 7
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Each byte forms a triplet with any two of the four bytes before it.
_TRIPLET_MASKS = [
    np.uint64(0xFF | 0xFF << 8 * near | 0xFF << 8 * far)
    for near, far in combinations(range(1, 5), 2)
]
_LENGTH_STEP = 1.3
_CHUNK_BYTES = 1 << 15

_HEADER_FIELDS = ((1, 2), (3, 1), (4, 1))
_BODY_WORDS = range(5, 69, 8)
_LOW_BITS = 0x55555555
_HEADER_PENALTY = 12


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``. Rows are not shuffled, filtered or deduplicated."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of the full text, regardless of length. Null or empty text has an all-zero digest."""
    return arrays.map_texts(compute_digests, "string", text)


def fingerprint_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DISTANCE``, or null if either is null.

    Each bucket contributes the difference between its quartile codes, or 6 if they are at opposite extremes. Each
    header field contributes 1 for a difference of one, and otherwise 12 for each unit beyond the first.
    """

    def parse_fields(start: int, num_digits: int) -> list[Column]:
        return [
            F.conv(F.substring(digest, start, num_digits), 16, 10).cast("long")
            for digest in (left, right)
        ]

    header_dist = sum(
        _header_distance(*parse_fields(*field)) for field in _HEADER_FIELDS
    )
    body_dist = sum(_bucket_distance(*parse_fields(start, 8)) for start in _BODY_WORDS)
    return F.when(
        F.isnotnull(left) & F.isnotnull(right),
        F.least(header_dist + body_dist, F.lit(MAX_DISTANCE)),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert the distance between two digests to a similarity score from 0 (unrelated) to 1 (identical)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def compute_digests(texts: pa.Array) -> pa.Array:
    counts = compute_bucket_counts(texts)
    quartiles = np.sort(counts)[
        :, [_NUM_BUCKETS // 4 - 1, _NUM_BUCKETS // 2 - 1, 3 * _NUM_BUCKETS // 4 - 1]
    ]
    quartile_codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    body = quartile_codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1]
    log_length = np.log1p(counts.sum(axis=1) // len(_TRIPLET_MASKS)) // np.log(
        _LENGTH_STEP
    )
    ratios = (15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)) @ [16, 1]
    packed = np.column_stack([log_length, ratios, body]).astype(np.uint8)
    return pa.array([row.tobytes().hex() for row in packed], pa.string())


def compute_bucket_counts(texts: pa.Array) -> np.ndarray:
    """Count the byte triplets that hash to each bucket, per text."""
    counts = np.zeros((len(texts), _NUM_BUCKETS), np.int64)
    for windows, lengths in arrays.iter_byte_windows(texts, _CHUNK_BYTES):
        rows = np.flatnonzero(lengths)
        row_offsets = np.repeat(np.arange(len(rows)) * _NUM_BUCKETS, lengths[rows])
        for salt, mask in enumerate(_TRIPLET_MASKS):
            flat_indices = row_offsets + arrays.hash_to_buckets(
                windows & mask, salt, _BUCKET_BITS
            )
            counts[rows] += np.bincount(
                flat_indices, minlength=len(rows) * _NUM_BUCKETS
            ).reshape(-1, _NUM_BUCKETS)
    return counts


def _header_distance(left: Column, right: Column) -> Column:
    diff = F.abs(left - right)
    return F.greatest(diff, _HEADER_PENALTY * (diff - 1))


def _bucket_distance(left: Column, right: Column) -> Column:
    """Compute the total distance across sixteen packed two-bit buckets."""
    diff_bits = left.bitwiseXOR(right)
    low = diff_bits.bitwiseAND(_LOW_BITS)
    high = F.shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS)
    differs_by_two = high.bitwiseAND(F.bitwise_not(low))
    # Codes 1 and 2 also differ in both bits, but only 0 and 3 consist of two equal bits.
    differs_by_three = high.bitwiseAND(low).bitwiseAND(
        F.bitwise_not(left.bitwiseXOR(F.shiftright(left, 1)))
    )
    return (
        F.bit_count(low)
        + 2 * F.bit_count(differs_by_two)
        + 5 * F.bit_count(differs_by_three)
    )
