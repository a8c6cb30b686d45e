"""Near-duplicate detection with SimHash: cluster documents whose fingerprints are within a small Hamming distance.

Texts are reduced to fingerprints during the scan, and only distinct fingerprints are compared, so exact duplicates
add no comparisons. The search is exact: no pair within the distance is missed.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeshift import workspace
from lakeshift.llm import arrays
from lakeshift.llm.components import (
    connected_components,
    salt_column,
    with_group_minimum,
)
from lakeshift.llm.documents import join_documents, with_row_keys
from lakeshift.llm.hamming import TILE_SIZE, find_near_duplicate_links

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_CHUNK = np.iinfo(np.uint16).max


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint of the full text. A bit is set if it is set in over half the shingle hashes.

    Text is ASCII lower-cased and split on ASCII whitespace. A shingle is a run of words joined by spaces, hashed
    with XXH64 and weighted by its frequency. A text with fewer than ``shingle_words`` words is a single shingle,
    and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return arrays.map_texts(compute_fingerprints, "long", text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the ``fingerprint`` of ``text``, and ``component_id`` for each row of ``docs``.

    Null texts and texts with no words have fingerprint zero and are clustered like any other.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(workspace.materialize(fingerprints), max_distance)


def cluster_fingerprints(
    docs: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Cluster documents by Hamming distance, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    ``docs`` must be materialized and have no null fingerprints. ``component_id`` is the smallest id in the row's
    connected component, where edges link fingerprints at most ``max_distance`` bits apart. It is null only if all
    ids in the component are null. Duplicate rows are preserved.
    """
    # Salt the fingerprints so that one shared by many documents does not become a hot join key.
    docs = docs.select(
        "doc_id", "fingerprint", salt_column(docs, "doc_id").alias("part")
    )
    salted_groups = workspace.materialize(
        docs.groupBy("fingerprint", "part").agg(F.min("doc_id").alias("first_id"))
    )
    distinct_fingerprints = workspace.materialize(
        salted_groups.select("fingerprint").distinct()
    )
    roots = connected_components(
        find_near_duplicate_links(distinct_fingerprints, max_distance, tile_size)
    )
    groups_with_roots = salted_groups.join(
        roots.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    groups_with_roots = groups_with_roots.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = with_group_minimum(
        groups_with_roots, "root", "first_id", "component_id"
    )
    return docs.join(component_ids.hint("merge"), ["fingerprint", "part"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` (nulls first) in each cluster, preserving all columns."""
    clusters = find_near_duplicates(with_row_keys(docs), shingle_words, max_distance)
    return join_documents(
        docs, clusters.select(F.col("component_id").alias("doc_id")).distinct()
    ).select("row.*")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
