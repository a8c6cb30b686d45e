import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeshift.llm import duckdb_sql, queries
from lakeshift.llm.documents import with_row_keys
from lakeshift.llm.mixing import compute_document_sizes, mix_sources
from lakeshift.llm.source_schedule import (
    assign_cyclic_weights,
    schedule_blocks,
    with_targets,
)
from lakeshift.session import session_settings
from tests.helpers import assert_matches_sql, assert_rows_equal, get_query_plan
from tests.llm.samples import generate_text

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, total: float, epochs: float) -> dict:
    if not weights:
        return {}
    targets = {
        source: total * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: epochs * sizes[source]
        for source in weights
        if targets[source] > epochs * sizes[source]
    }
    if not capped:
        return targets
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | reference_targets(
        sizes, remaining_weights, total - sum(capped.values()), epochs
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, frame):
    sources = ["", "B", "a", *[f"s{i:03d}" for i in range(300)], "￿", "🌱", None]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = assign_cyclic_weights(
            frame("source string", [(source,) for source in sources[::-1] * 2]),
            [3, 1, 2],
        )
    assert_rows_equal(
        weights, [(source, [3.0, 1.0, 2.0][i % 3]) for i, source in enumerate(sources)]
    )


@pytest.mark.parametrize("share", [0, 0.5, 1.5, 1.99, 3])
def test_excess_is_redistributed_until_no_target_exceeds_cap(frame, share):
    sizes = {"a": 1000, "b": 10, "c": 90, "d": 0, "e": 300}
    weights = {"a": 1.0, "b": 3.0, "c": 1.0, "d": 5.0, "e": 1.0}
    sources = frame(
        "source string, source_size bigint, weight double",
        [(s, sizes[s], weights[s]) for s in sizes],
    )
    expected = reference_targets(sizes, weights, share * 1400, 2.0)
    assert_rows_equal(
        with_targets(sources, share, 2).select("source", "target"), expected.items()
    )


@pytest.mark.parametrize(
    "blocks", [[1], [1, 1], [700, 200, 100, 21, 3, 0], [500, *[1] * 100], [513, 512]]
)
def test_every_schedule_prefix_preserves_source_proportions(frame, blocks):
    expected = {None if i == 1 else str(i): count for i, count in enumerate(blocks)}
    slots = sorted(
        schedule_blocks(
            frame("source string, blocks bigint", expected.items())
        ).collect()
    )
    assert [row.slot for row in slots] == list(range(sum(blocks)))
    scheduled = Counter()
    for count, row in enumerate(slots, 1):
        assert row.block == scheduled[row.source]
        scheduled[row.source] += 1
        assert all(
            abs(scheduled[s] - count * expected[s] / len(slots)) <= math.log2(count) + 2
            for s in expected
        )
    assert scheduled == Counter(expected)


@pytest.fixture(scope="module")
def uneven(frame):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["small", None, "unweighted"]
    rows = [
        (n, rng.choice(sources), rng.choice([0, 1, 7, 40, 333])) for n in range(400)
    ]
    return frame(SIZES_SCHEMA, rows), frame(
        WEIGHTS_SCHEMA, [("hot", 1.0), ("small", 9.0), (None, 0.3), ("absent", 1.0)]
    )


def test_pieces_fill_fixed_size_blocks_and_meet_source_targets(uneven):
    mix = mix_sources(*uneven, total_share=0.8, max_epochs=2, block_tokens=50)
    pieces = mix.pieces.orderBy("slot", "slot_offset").collect()
    usage = mix.usage().collect()
    slot_tokens = Counter()
    tokens_read = Counter()
    slot_sources = defaultdict(set)
    for piece in pieces:
        assert (piece.slot_offset, piece.start) == (
            slot_tokens[piece.slot],
            tokens_read[piece.doc_id, piece.epoch],
        )
        slot_tokens[piece.slot] += piece.tokens
        tokens_read[piece.doc_id, piece.epoch] += piece.tokens
        slot_sources[piece.slot].add(piece.source)
    assert sorted(slot_tokens) == list(range(len(slot_tokens))) and all(
        len(sources) == 1 for sources in slot_sources.values()
    )
    assert (
        max(slot_tokens.values()) == 50
        and sum(tokens < 50 for tokens in slot_tokens.values()) <= 3
    )

    source_tokens = Counter()
    targets = {row.source: row.target for row in usage}
    for row in usage:
        assert (
            row.taken
            == tokens_read[row.doc_id, 0] + tokens_read[row.doc_id, 1]
            <= 2 * row.size
        )
        assert row.source != "small" or row.taken == 2 * row.size
        source_tokens[row.source] += row.taken
    assert len(usage) == 400 and targets["unweighted"] == 0
    assert all(
        abs(source_tokens[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, uneven):
    sizes, weights = uneven
    baseline = mix_sources(sizes, weights, 0.5).pieces.collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(
            mix_sources(sizes.repartition(5), weights, 0.5).pieces, baseline
        )
    assert set(mix_sources(sizes, weights, 0.5, seed=1).pieces.collect()) != set(
        baseline
    )


def test_sizes_and_mix_handle_null_empty_duplicate_and_long_documents(frame):
    rows = [
        (1, None, None),
        (2, " \t", "a"),
        (None, "one word two", "a"),
        *[(3, generate_text(1, 100_000), None)] * 2,
    ]
    docs = frame("doc_id bigint, text string, source string", rows).withColumns(
        {"size": F.lit(-1), "taken": F.lit(9)}
    )
    assert_rows_equal(
        compute_document_sizes(docs),
        [(1, None, 0), (2, "a", 0), (None, "a", 2), (3, None, 100_000)],
    )
    mix = queries.build_standard_mix(docs)
    assert_rows_equal(
        mix.usage().select("doc_id", "taken"), [(1, 0), (2, 0), (None, 4), (3, 149_999)]
    )
    assert_rows_equal(
        mix.whole_documents().select("doc_id", "epoch"), [(None, 0), (None, 1), (3, 0)]
    )


def test_every_mix_prefix_preserves_source_proportions(frame):
    docs = frame(
        "doc_id bigint, text string, source string",
        [(n, "two words", "ab"[n % 2]) for n in range(400)],
    )
    weights = frame(WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0)])
    mix = mix_sources(
        compute_document_sizes(with_row_keys(docs)),
        weights,
        max_epochs=2,
        block_tokens=2,
    )
    sources = [row.source for row in mix.rows_of(docs).collect()]
    assert len(sources) == 400 and all(
        abs(sources[:count].count("b") - count / 4) <= 3 for count in range(401)
    )


def test_empty_input_produces_empty_mix(no_documents):
    assert_rows_equal(queries.build_standard_mix(no_documents).usage(), [])


def test_standard_mix_meets_targets_without_python_udfs(spark, data_dir):
    usage = queries.mix_usage(spark, data_dir)
    assert not any(
        node in get_query_plan(usage)
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert_matches_sql(
        usage.select("doc_id", "size", "source_size"),
        data_dir,
        duckdb_sql.DOCUMENT_AND_SOURCE_SIZES,
    )
    sources = usage.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken")
    )
    sources = sources.orderBy(F.asc_nulls_last("source")).collect()
    sizes = {row.source: row.source_size for row in sources}
    targets = reference_targets(
        sizes,
        {s: [3, 1, 2][n % 3] for n, s in enumerate(sizes)},
        1.5 * sum(sizes.values()),
        2,
    )
    assert all(
        math.isclose(row.target, targets[row.source])
        and abs(row.taken - row.target) <= 0.5
        for row in sources
    )
