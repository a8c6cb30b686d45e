import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from lakeshift.llm import arrays, duckdb_sql, queries
from lakeshift.llm.context_mixer import NGRAM_MASK, ORDERS, ContextMixer, OrderCounts
from lakeshift.llm.lm_scoring import ByteModel, score_texts, train_context_mixer
from lakeshift.llm.unigrams import count_unigrams, score_unigrams
from lakeshift.sources.parquet import read_dataset
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

CORPUS = [generate_text(seed, 200) for seed in range(200)]


def extract_ngrams(text: str) -> np.ndarray:
    return next(arrays.iter_byte_windows(pa.array([text]), 10**8))[0] & NGRAM_MASK


def load_in_memory_model(stored: ByteModel) -> ContextMixer:
    ngrams, frequencies = (
        values.to_numpy() for values in stored.grams.toArrow().columns
    )
    counts = [
        OrderCounts.of(order, ngrams.view(np.uint64), frequencies) for order in ORDERS
    ]
    return ContextMixer(counts, stored.weights, stored.refinements)


def generate_random_chars(seed: int, length: int) -> str:
    """Generate a synthetic string of random digits and punctuation."""
    return "".join(
        random.Random(seed).choices("0123456789!#$%&()*+,-./:;<=>?@[]", k=length)
    )


@pytest.fixture(scope="module")
def stored(texts) -> ByteModel:
    return train_context_mixer(texts(CORPUS).repartition(3))


@pytest.fixture(scope="module")
def model(stored) -> ContextMixer:
    return load_in_memory_model(stored)


@pytest.mark.parametrize("context", ["", "kalo m", "never seen"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (
        np.uint64(int.from_bytes(context.encode()[-7:]) << 8)
        | np.arange(256, dtype=np.uint64)
    ) & NGRAM_MASK
    assert math.isclose(np.exp2(-model.cost(ngrams)).sum(), 1, abs_tol=1e-4)


def test_counts_are_complete_and_independent_of_partitioning(texts, model):
    assert [counts.totals[-1] for counts in model.counts] == len(ORDERS) * [
        sum(len(text) + 1 for text in CORPUS)
    ]
    np.testing.assert_equal(
        vars(load_in_memory_model(train_context_mixer(texts(CORPUS).coalesce(1)))),
        vars(model),
    )


def test_counts_are_exact_with_millions_of_contexts(texts):
    corpus = [*CORPUS[:5], *(generate_random_chars(seed, 100_000) for seed in range(5))]
    model = load_in_memory_model(train_context_mixer(texts(corpus)))
    train_ngrams = np.concatenate([extract_ngrams(text + "\n") for text in corpus])
    query_ngrams = extract_ngrams(
        " ".join(
            [
                CORPUS[0][:40],
                corpus[-1][:40],
                generate_random_chars(99, 40),
                generate_text(1, 5, "cc"),
            ]
        )
    )
    for order, counts in zip(ORDERS, model.counts):
        train_keys, query_keys = (
            ngrams & arrays.ngram_mask(order + 1)
            for ngrams in (train_ngrams, query_ngrams)
        )
        same_context_keys = train_keys[
            np.isin(train_keys >> 8, query_keys >> 8)
        ].tolist()
        prefix_counts = Counter(
            (shift, key >> shift) for key in same_context_keys for shift in range(8)
        )
        expected = [
            [
                prefix_counts[shift, key >> shift & ~1 | bit]
                for shift in range(7, -1, -1)
                for key in query_keys.tolist()
            ]
            for bit in (0, 1)
        ]
        assert counts.zeros_and_ones(query_keys).tolist() == expected


def test_unseen_contexts_do_not_use_counts_from_seen_contexts(texts):
    model = train_context_mixer(
        texts([generate_random_chars(seed, 100_000) for seed in range(5)])
    )
    # The training data contains no letters, so letter order must not affect the score.
    shuffled = [
        "a" + "".join(random.Random(seed).sample("bcdefghijklm", 12))
        for seed in range(20)
    ]
    scores = [row.score for row in score_texts(texts(shuffled), model).collect()]
    assert scores == pytest.approx(20 * scores[:1], rel=1e-6)


@pytest.mark.parametrize("frequent_grams", [0, 500, 10**6])
def test_sharded_scores_match_in_memory_model(texts, frequent_grams):
    sharded = train_context_mixer(texts(CORPUS), grams_per_shard=500)
    samples = [
        CORPUS[0],
        generate_text(999),
        generate_text(999),
        generate_text(1, 60, "cc"),
        generate_random_chars(1, 200_000),
        "",
    ]
    expected = [
        load_in_memory_model(sharded).cost(extract_ngrams(text + "\n")).mean()
        for text in samples
    ]
    scored = score_texts(
        texts(samples), sharded, frequent_grams, keep_text=False
    ).orderBy("doc_id")
    assert sharded.shards > 1 and "text" not in scored.columns
    np.testing.assert_allclose(
        [row.bits_per_byte for row in scored.collect()], expected, rtol=1e-6
    )


def test_learned_weights_outperform_single_order_and_uniform_baselines(model):
    ngrams = extract_ngrams(generate_text(999, 2000))
    untrained = ContextMixer.untrained([])
    one_hot_vectors = np.eye(len(ORDERS), dtype=np.float32)
    single_order_weights = [
        np.broadcast_to(one_hot[:, None], untrained.weights.shape)
        for one_hot in one_hot_vectors
    ]
    baselines = [
        ContextMixer(model.counts, weights, untrained.refinements)
        for weights in (untrained.weights, *single_order_weights)
    ]
    assert model.cost(ngrams).mean() < min(
        baseline.cost(ngrams).mean() for baseline in baselines
    )


def test_in_domain_text_has_lower_bits_per_byte_than_scrambled_or_foreign_text(
    texts, stored
):
    in_domain = generate_text(999)
    # Deliberately corrupt the synthetic text by shuffling its characters.
    scrambled = "".join(random.Random(0).sample(in_domain, len(in_domain)))
    rows = (
        score_texts(texts([in_domain, scrambled, generate_text(999, 60, "cc")]), stored)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        rows[0].bits_per_byte < 2
        and rows[1].bits_per_byte > 4
        and rows[2].bits_per_byte > 6
    )


def test_score_is_log_likelihood_of_full_normalized_text(texts, stored, model):
    samples = [*EDGE_CASE_TEXTS, "a", "KA  lo\nmi", generate_text(1, 2000) * 500]
    expected = []
    for doc_id, text in enumerate(samples):
        costs = model.cost(
            extract_ngrams(
                b" ".join((text or "").encode().lower().split()).decode() + "\n"
            )[:30_000]
        )
        expected.append((doc_id, -costs.sum() * math.log10(2), costs.mean()))
    *actual, longest = (
        score_texts(texts(samples), stored).drop("text").orderBy("doc_id").collect()
    )
    np.testing.assert_allclose(actual, expected[:-1], rtol=1e-5)
    assert math.isclose(
        longest.score, expected[-1][1] * len(samples[-1]) / 30_000, rel_tol=0.02
    )


def test_untrained_model_scores_eight_bits_per_byte(frame, no_documents):
    empty_model = train_context_mixer(no_documents)
    docs = frame("score string, text string, bits_per_byte int", [("x", "abc", None)])
    assert_rows_equal(
        score_texts(docs, empty_model), [(-32 * math.log10(2), "abc", 8.0)]
    )
    assert_rows_equal(score_texts(no_documents, empty_model), [])


@pytest.mark.parametrize("frequent_words", [0, 1, 100])
def test_unigram_scores_are_independent_of_broadcast_vocabulary_size(
    frame, texts, frequent_words
):
    long_word = "x" * 100_000
    model = count_unigrams(texts(["A a\tb", None, f"É {long_word}"]))
    assert (model.texts, model.tokens, model.distinct_tokens) == (3, 8, 5)
    rows = [("a B b é", 1, "x")] * 2 + [
        (f"{long_word} {long_word}y", None, "x"),
        (None, 2, None),
    ]
    scored = score_unigrams(
        frame("text string, row_no int, n_known string", rows), model, frequent_words
    )
    expected = [(1, 5, 4, math.log10(3 * 2 * 2 * 4 / 14**5))] * 2
    assert_rows_equal(
        scored,
        [
            *expected,
            (None, 3, 2, math.log10(2 * 4 / 14**3)),
            (2, 1, 1, math.log10(4 / 14)),
        ],
    )


def test_unigram_model_from_empty_corpus_has_no_known_tokens(texts, no_documents):
    model = count_unigrams(no_documents)
    assert_rows_equal(
        score_unigrams(texts(["a b"]).drop("doc_id"), model), [(3, 0, 0.0)]
    )
    assert_rows_equal(score_unigrams(no_documents, model), [])


def test_documents_are_scored_by_models_trained_without_held_out_fold(
    spark, data_dir, tmp_path
):
    scored = queries.text_likelihoods(spark, data_dir)
    rows = scored.collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 7 == 2) and row.score < 0
        for row in rows
    )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.5
    docs_with_split = read_dataset(spark, data_dir, "documents").join(
        scored.select("doc_id", "held_out"), "doc_id"
    )
    docs_with_split.write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        scored.drop("score", "bits_per_byte"), str(tmp_path), duckdb_sql.UNIGRAM_SCORES
    )
