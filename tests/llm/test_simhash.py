import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeshift.llm import hamming, queries
from lakeshift.llm.components import connected_components
from lakeshift.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
    simhash,
)
from lakeshift.sources.parquet import read_dataset
from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(fingerprints: dict[int, int], radius: int = 3) -> dict[int, int]:
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if (x ^ y).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def test_simhash_matches_reference_implementation(texts):
    samples = [
        *EDGE_CASE_TEXTS,
        "Two words",
        "a b c",
        "a b c d",
        "a b c a b c a b c x",
        generate_text(1, 70_000),
    ]
    expected = [
        (n, to_signed_int64(reference_simhash(text))) for n, text in enumerate(samples)
    ]
    assert_rows_equal(texts(samples).select("doc_id", simhash("text")), expected)
    assert_rows_equal(
        texts(["One  TWO\nthree"]).select(
            simhash("text") == F.xxhash64(F.lit("one two three"))
        ),
        [(True,)],
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 1024), (3, 1), (0, 4), (6, 8)])
def test_fingerprint_clusters_match_brute_force(frame, radius, tile_size):
    rng = random.Random(radius)
    values = [0, 1, 2**63, 2**64 - 1]
    while len(values) < 900:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1))
        )
        values.append(
            rng.getrandbits(64)
            if rng.random() < 0.3
            else rng.choice(values) ^ flip_mask
        )
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    docs = frame(
        "doc_id bigint, fingerprint bigint",
        [(n, to_signed_int64(value)) for n, value in fingerprints.items()],
    )
    clusters = cluster_fingerprints(docs, radius, tile_size).drop("fingerprint")
    assert_rows_equal(clusters, reference_groups(fingerprints, radius).items())


def test_segment_count_scales_with_input_and_plan_avoids_cross_join(frame):
    segment_counts = [
        hamming.choose_segment_count(10**power, 3, 1024) for power in (3, 6, 9, 11)
    ]
    assert segment_counts[0] == 1 and segment_counts == sorted(set(segment_counts))
    assert hamming.compute_profile_offsets(2, 1, 100) == [0, 1, 100]
    plan = get_query_plan(
        hamming.find_near_duplicate_links(frame("fingerprint bigint", [(0,), (1,)]), 3)
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_connected_components_handles_long_chains_and_large_stars(frame):
    chain = random.Random(0).sample(range(1000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(2000, 4000)],
        (7000, 7000),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = {node: root for node, root in roots.items() if node != root}
    assert_rows_equal(
        connected_components(frame("node bigint, other bigint", edges * 2)),
        expected.items(),
    )


def test_null_and_blank_texts_cluster_together(frame, no_documents):
    rows = [(3, None, "x"), (2, " ", "x"), (2, " ", "x"), (None, "", None)]
    docs = frame("doc_id bigint, text string, fingerprint string", rows)
    assert_rows_equal(
        find_near_duplicates(docs), [(3, 0, 2), (2, 0, 2), (2, 0, 2), (None, 0, 2)]
    )
    assert_rows_equal(find_near_duplicates(no_documents), [])


def test_deduplication_keeps_one_document_per_cluster(frame):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    rows = [
        (2, text, 9),
        (2, text, 9),
        (5, text.upper() + " added", 0),
        (3, other_text, None),
        (None, "no id", 1),
    ]
    deduplicated_df = drop_near_duplicates(
        frame("doc_id bigint, text string, component_id int", rows)
    )
    assert_rows_equal(deduplicated_df.select("*"), [rows[0], *rows[3:]])
    assert (
        get_query_plan(deduplicated_df).partition("LocalTableScan")[0].count("Exchange")
        == 1
    )


def test_document_clusters_match_brute_force(spark, data_dir):
    fingerprints = {
        doc.doc_id: reference_simhash(doc.text)
        for doc in read_dataset(spark, data_dir, "documents").collect()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", cluster_id)
        for n, cluster_id in reference_groups(fingerprints).items()
    ]
    assert_rows_equal(queries.near_copies(spark, data_dir), expected)
