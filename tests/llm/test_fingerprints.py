import math
import random
from itertools import combinations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lakeshift.llm.fingerprints import (
    fingerprint_distance,
    compute_digests,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text


def reference_digest(text: str | None) -> str:
    data = bytes(4) + (text or "").encode()
    counts = [0] * 128
    for pos in range(4, len(data)):
        for salt, (near, far) in enumerate(combinations(range(1, 5), 2)):
            triplet = (
                data[pos] + data[pos - near] * 256**near + data[pos - far] * 256**far
            )
            counts[triplet * 0x9E3779B97F4A7C15 ** (salt + 1) % 2**64 >> 57] += 1
    quartiles = sorted(counts)[31:96:32]
    ratios = "".join(
        f"{15 * quartile // max(quartiles[2], 1):x}" for quartile in quartiles[:2]
    )
    body = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return f"{int(math.log(len(data) - 3, 1.3)):02x}{ratios}{int(body, 4):064x}"


def reference_distance(left: str, right: str) -> int:
    header_diffs = [
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in [(0, 2), (2, 3), (3, 4)]
    ]
    bucket_diffs = [
        abs((int(left, 16) >> shift & 3) - (int(right, 16) >> shift & 3))
        for shift in range(0, 256, 2)
    ]
    header_distance = sum(max(diff, 12 * (diff - 1)) for diff in header_diffs)
    return min(300, header_distance + sum([0, 1, 2, 6][diff] for diff in bucket_diffs))


@given(st.lists(st.text(max_size=80), min_size=1, max_size=4))
def test_digests_match_reference_implementation(samples):
    assert compute_digests(pa.array(samples)).to_pylist() == list(
        map(reference_digest, samples)
    )


def test_fingerprints_edge_case_duplicate_and_long_texts(texts, no_documents):
    samples = [*EDGE_CASE_TEXTS, "a", generate_text(1, 12_000)]
    assert reference_digest(None) == "0" * 68
    expected = [(n, text, reference_digest(text)) for n, text in enumerate(samples)]
    assert_rows_equal(fingerprint_documents(texts(samples)), expected)
    assert_rows_equal(fingerprint_documents(no_documents), [])


def test_overwrites_existing_fingerprint_column(frame):
    assert_rows_equal(
        fingerprint_documents(frame("fingerprint int, text string", [(1, "a")])),
        [(reference_digest("a"), "a")],
    )


def test_distances_match_reference_implementation(frame):
    rng = random.Random(0)
    pairs = [("0" * 68, "f" * 68)]
    for mutation_level in range(200):
        left = rng.choices("0123456789abcdef", k=68)
        right = [
            rng.choice(left) if rng.random() < mutation_level / 200 else digit
            for digit in left
        ]
        pairs.append(("".join(left), "".join(right)))
    df = frame("a string, b string", [*pairs, (None, "0" * 68)])
    expected = [
        (a, b, reference_distance(a, b), reference_distance(a, b)) for a, b in pairs
    ]
    assert_rows_equal(
        df.select("*", fingerprint_distance("a", "b"), fingerprint_distance("b", "a")),
        [*expected, (None, "0" * 68, None, None)],
    )


def test_similarity_decreases_with_edit_size(frame):
    text = generate_text(1, 400)
    other = generate_text(2, 400, "bb")
    variants = [text, text[:-20] + other[:20], text[:-700] + other[:700], other[:100]]
    df = frame("a string, b string", [(text, variant) for variant in variants])
    scores = df.select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    ).collect()
    identical, small_edit, large_edit, unrelated = (score for (score,) in scores)
    assert 1 == identical > small_edit > 0.9 > large_edit > 0.5 > unrelated >= 0
