from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshift import workspace
from lakeshift.llm import bpe, queries
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text

LANG_SOURCE_PAIRS = [("aa", "a"), ("bb", "b"), ("aa", None)] * 20
CLEAN_DOCS = [
    (n, generate_text(n, 300, lang), lang, source, 0)
    for n, (lang, source) in enumerate(LANG_SOURCE_PAIRS)
]
LONG_TEXT = generate_text(500, 5000)
EDGE_CASE_DOCS = [
    (100, None, None, None, None),
    (101, "12 345", "aa", "a", 6),
    (102, CLEAN_DOCS[0][1].replace(" ", ""), "aa", "a", 0),
    CLEAN_DOCS[1],
    (103, LONG_TEXT, None, "a", 0),
    (104, LONG_TEXT + " kalo", "aa", "a", 0),
    (None, generate_text(600, 300), "aa", "a", 0),
]


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, frame):
    extra_columns = {
        name: F.lit(7)
        for name in ("score", "rejected", "kept", "fingerprint", "size", "epoch", "row")
    }
    docs, stage_ids = (
        frame(DOCUMENTS_SCHEMA, CLEAN_DOCS + EDGE_CASE_DOCS).withColumns(extra_columns),
        {},
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = workspace.materialize(stage(spark, docs, "unused"))
        stage_ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert stage_ids["language_id"] == Counter([*range(60), 1, 102, 103, 104, None])
    assert stage_ids["exact_dedup"] == Counter([*range(60), 103, 104, None])
    assert stage_ids["simhash_near_dedup"] == Counter([*range(60), 103, None])
    assert (
        stage_ids["bpe_encoding"] == stage_ids["mix_sources"]
        and max(stage_ids["mix_sources"].values()) == 2
    )
    # The budget of 1.5 * 23,300 words is split 3:1:2 across sources, with a tolerance of half a document.
    original_texts = {row[0]: row[1] for row in CLEAN_DOCS + EDGE_CASE_DOCS}
    word_counts = Counter()
    for row in docs.collect():
        word_counts[row.source] += len(original_texts[row.doc_id].split())
    assert (
        abs(word_counts["a"] - 17_475) <= 2500
        and abs(word_counts["b"] - 5825) <= 150
        and abs(word_counts[None] - 11_650) <= 150
    )
    decoded = bpe.decode(docs, queries.load_standard_vocabulary()).collect()
    assert all(row.decoded == original_texts[row.doc_id] for row in decoded)


@pytest.mark.parametrize(
    "rows", [[], CLEAN_DOCS[:1]], ids=["no document", "one document"]
)
def test_pipeline_handles_empty_and_single_document_corpora(
    spark, frame, tmp_path, rows
):
    frame(DOCUMENTS_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result.count() == 2 * len(rows)
