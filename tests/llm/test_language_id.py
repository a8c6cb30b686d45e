import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshift.llm import queries
from lakeshift.llm.documents import in_fold
from lakeshift.llm.language_id import (
    LanguageModel,
    drop_rejected,
    identify_language,
    train_language_model,
)
from lakeshift.sources.parquet import read_dataset
from tests.helpers import assert_rows_equal
from tests.llm.samples import SYLLABLES, generate_text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def corpus(frame):
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 300)
    ]
    return frame(
        LABELLED_SCHEMA,
        [
            *rows,
            (None, None, "aa"),
            (1000, "12345", "no letters"),
            (1001, generate_text(0), None),
            rows[0],
        ],
    )


@pytest.fixture(scope="module")
def model(corpus) -> LanguageModel:
    return train_language_model(corpus)


def test_unseen_texts_are_classified_correctly_and_not_rejected(frame, model):
    rows = [
        (n, generate_text(5000 + n, 2 + n, lang).upper(), lang)
        for n, lang in enumerate(list(SYLLABLES) * 40)
    ]
    predictions = identify_language(frame(LABELLED_SCHEMA, rows), model).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 and not row.rejected
        for row in predictions
    )


def test_unknown_languages_are_rejected_but_still_get_a_prediction(texts, model):
    gibberish = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=500))
    unknown = texts(["Το γρήγορο καφέ αλεπουδάκι πηδά", "日本語の文章です", gibberish])
    assert all(
        row.rejected and row.lang_pred in SYLLABLES
        for row in identify_language(unknown, model).collect()
    )


def test_texts_without_letters_are_undetermined(texts, model):
    predictions = identify_language(
        texts([None, "", " \n", "12 + 3!", "́", "🌱"]), model
    )
    assert_rows_equal(
        predictions.select("lang_pred", "score", "rejected"), [("und", 0.0, True)] * 6
    )


def test_long_text_is_classified_without_truncation(texts, model):
    long_text = generate_text(1, 5000, "aa") + " " + generate_text(2, 3000, "bb") * 100
    assert_rows_equal(
        identify_language(texts([long_text]), model).select("lang_pred"), [("bb",)]
    )


def test_embedding_is_independent_of_other_texts_in_batch(model):
    samples = [
        generate_text(1, 4000),
        "",
        generate_text(2, 3, "cc"),
        generate_text(3, 2500, "bb"),
    ]
    unbatched = [model.embed(pa.array([text]))[0][0] for text in samples]
    np.testing.assert_allclose(
        model.embed(pa.array(samples))[0], unbatched, rtol=1e-4, atol=1e-6
    )


def test_scores_are_calibrated_under_label_noise(frame):
    rng = random.Random(0)
    pairs = enumerate([("aa", "bb"), ("bb", "aa")] * 900)
    rows = [
        (n, generate_text(n, 80, lang), lang if rng.random() < 0.8 else other)
        for n, (lang, other) in pairs
    ]
    noisy_docs = frame(LABELLED_SCHEMA, rows)
    (mean_score,) = (
        identify_language(noisy_docs, train_language_model(noisy_docs))
        .agg(F.avg("score"))
        .first()
    )
    assert 0.7 < mean_score < 0.9


def test_training_is_deterministic_and_respects_max_documents(corpus, model):
    retrained = train_language_model(corpus.repartition(7))
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.min_familiarity == model.min_familiarity
    )
    assert train_language_model(corpus, max_documents=2).languages == ("aa", "bb")


def test_handles_duplicate_rows_and_conflicting_column_names(frame, model):
    valid_row = (generate_text(1), "x", None, True)
    docs = frame(
        "text string, lang_pred string, score int, rejected boolean",
        [valid_row, valid_row, (None, "y", 1, False)],
    )
    assert_rows_equal(drop_rejected(docs, model), [valid_row, valid_row])
    assert_rows_equal(
        identify_language(docs, model).drop("text", "score"),
        [("aa", False), ("aa", False), ("und", True)],
    )


def test_model_trained_on_empty_corpus_rejects_all_texts(texts, no_documents, model):
    empty_model = train_language_model(no_documents)
    assert_rows_equal(
        identify_language(texts(["some words"]), empty_model).drop("text"),
        [(0, "und", 0.0, True)],
    )
    assert_rows_equal(identify_language(no_documents, model), [])


def test_held_out_documents_are_classified_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = read_dataset(spark, data_dir, "documents")
    corrupted_label = F.when(in_fold(2, 4), "wrong").otherwise(F.col("lang"))
    docs.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs, "doc_id")
        .filter("held_out AND text IS NOT NULL")
    )
    accuracy, rejection_rate = predictions.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.02
