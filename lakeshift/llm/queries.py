"""Predefined queries that run the corpus operators on a directory with one ``<table>.parquet`` per input.

Models are trained on all but one fold of the documents. Each result flags that fold as ``held_out`` so that it can
be used for evaluation.
"""

import os
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import bpe
from lakeshift.llm.documents import in_fold, with_row_keys
from lakeshift.llm.exact_dedup import find_exact_duplicates
from lakeshift.llm.html_extraction import extract_main_text
from lakeshift.llm.language_id import identify_language, train_language_model
from lakeshift.llm.lm_scoring import score_texts, train_context_mixer
from lakeshift.llm.mixing import Mix, compute_document_sizes, mix_sources
from lakeshift.llm.simhash import find_near_duplicates
from lakeshift.llm.source_schedule import assign_cyclic_weights
from lakeshift.llm.toxicity import score_toxicity, train_toxicity_model
from lakeshift.llm.unigrams import count_unigrams, score_unigrams
from lakeshift.sources.parquet import read_dataset, read_datasets


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the total word count, with cyclic source weights 3, 1, 2 and at most two epochs."""
    sizes = compute_document_sizes(docs)
    return mix_sources(
        sizes, assign_cyclic_weights(sizes, [3, 1, 2]), total_share=1.5, max_epochs=2
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_dataset(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    vocabulary = load_standard_vocabulary()
    encoded_df = bpe.encode(read_dataset(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        "n_tokens",
        _hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document, with its source's size and target."""
    usage = build_standard_mix(read_dataset(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs, labels = read_datasets(spark, data_dir, "documents", "labels")
    held_out = in_fold(1, 3)
    model = train_toxicity_model(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_dataset(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_dataset(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_dataset(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on 6 of 7 folds."""
    docs = read_dataset(spark, data_dir, "documents")
    docs = with_row_keys(docs.select("doc_id", in_fold(2, 7).alias("held_out"), "text"))
    train_docs = docs.filter(~F.col("held_out"))
    unigram_model = count_unigrams(train_docs)
    # Score each model in a separate scan, so that a task never holds both in memory.
    mixer_scores = score_texts(docs, train_context_mixer(train_docs), keep_text=False)
    mixer_scores = mixer_scores.drop("held_out").dropDuplicates(["doc_id"])
    scored_df = score_unigrams(docs, unigram_model).join(
        mixer_scores.hint("merge"), "doc_id"
    )
    return scored_df.select(
        F.col("doc_id.id").alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def _hash_token_ids(token_ids: Column | str) -> Column:
    """Return the SHA-256 of each list of token ids, encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy()
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [
                sha256(ids[start:stop].astype("<u4")).hexdigest()
                for start, stop in bounds
            ],
            pa.string(),
        )

    return digest(token_ids)
