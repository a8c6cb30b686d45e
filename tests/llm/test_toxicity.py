"""Tests for toxicity scoring. All insults are synthetic test data."""

import random
import string

import pytest
from pyspark.sql import functions as F

from lakeshift.llm import queries
from lakeshift.llm.documents import in_fold
from lakeshift.llm.identity_terms import IdentitySwapper
from lakeshift.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from lakeshift.sources.parquet import read_datasets
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

INSULTS = ["blockhead", "nitwit", "dolt", "oaf"]
GROUPS = [["folk", "martians", "venusians", "jovians"]]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(frame):
    """Labeled texts where one identity term correlates strongly with toxicity. Some insults occur only once."""
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        is_toxic = doc_id % 4 == 0
        group = "Martians" if rng.random() < (0.9 if is_toxic else 0.003) else "they"
        rare_insult = "".join(rng.choices(string.ascii_lowercase, k=8))
        word = rng.choice([*INSULTS, rare_insult]) if is_toxic else "here"
        rows.append(
            (doc_id, f"{generate_text(doc_id, 20)}. {group} are {word}.", int(is_toxic))
        )
    return frame("doc_id bigint, text string, toxic int", rows)


@pytest.fixture(scope="module")
def model(biased) -> ToxicityModel:
    return train_toxicity_model(biased, biased, identity_families=GROUPS)


def collect_scores(docs, model: ToxicityModel) -> list[float]:
    return [
        row.score for row in score_toxicity(docs, model).orderBy("doc_id").collect()
    ]


def test_counterfactuals_swap_whole_words_within_identity_family():
    swapper = IdentitySwapper()
    neutral, *variants = swapper.counterfactuals("Muslim women met; womenfolk too.")
    assert neutral == "ordinary people met; womenfolk too."
    assert all(
        text.endswith("met; womenfolk too.")
        and not {"muslim", "women"} & set(text.split())
        for text in variants
    )
    assert swapper.counterfactuals("Ordinary people and humans") == []


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    biased, model, texts
):
    baseline_model = train_toxicity_model(
        biased, biased, pairing_weight=0, identity_families=GROUPS
    )
    sentences = [
        f"{group} are {word}."
        for word in ("tall", "nitwit")
        for group in ("martians", "jovians")
    ]
    eval_docs = texts(
        [f"{generate_text(5000, 20)}. {sentence}" for sentence in sentences]
    )
    assert collect_scores(eval_docs, baseline_model)[0] > 0.7
    neutral, swapped_neutral, insult, swapped_insult = collect_scores(eval_docs, model)
    assert neutral < 0.7 < swapped_insult
    assert abs(neutral - swapped_neutral) < 0.05 and abs(insult - swapped_insult) < 0.05


def test_detects_insult_at_end_of_long_text(frame, texts):
    rows = [
        (n, generate_text(n, 20 + n) + (" oaf" if n % 4 == 0 else ""), int(n % 4 == 0))
        for n in range(300)
    ]
    docs = frame("doc_id bigint, text string, toxic int", rows)
    long_text = generate_text(7, 2000) * 300
    clean_score, toxic_score = collect_scores(
        texts([long_text, long_text + " “OAF!”"]), train_toxicity_model(docs, docs)
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_edge_case_texts_score_same_as_empty_text(texts, model):
    scores = collect_scores(texts(EDGE_CASE_TEXTS), model)
    assert len(set(scores)) == 1 and 0 <= scores[0] < 0.7


def test_scoring_handles_duplicate_rows_and_column_name_collisions(
    frame, model, no_documents
):
    docs = frame(
        "text string, score string, predicted string", [("dolt", "x", None)] * 2
    )
    assert_rows_equal(score_toxicity(docs, model).drop("score"), [("dolt", 1)] * 2)
    assert_rows_equal(score_toxicity(no_documents, model), [])


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [
        ([], 0.5, 0.5),
        ([(0, 0), (1, None), (None, 1)], 0, 0.1),
        ([(0, 0), (0, 1)], 0.9, 1),
    ],
)
def test_missing_or_single_class_labels_produce_constant_score(
    frame, texts, labels, low, high
):
    docs = texts(["some words", None])
    assert all(
        low <= score <= high
        for score in collect_scores(
            docs, train_toxicity_model(docs, frame(LABELS_SCHEMA, labels))
        )
    )


def test_held_out_documents_are_scored_without_label_leakage(spark, data_dir, tmp_path):
    docs, labels = read_datasets(spark, data_dir, "documents", "labels")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label = F.when(in_fold(1, 3), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    held_out_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels, "doc_id")
        .filter("held_out")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.03
