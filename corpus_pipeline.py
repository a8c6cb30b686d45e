"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. Every stage accepts an empty table and passes extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeshift import workspace
from lakeshift.llm import bpe
from lakeshift.llm.documents import with_row_keys
from lakeshift.llm.exact_dedup import drop_exact_duplicates
from lakeshift.llm.language_id import drop_rejected, train_language_model
from lakeshift.llm.queries import build_standard_mix, load_standard_vocabulary
from lakeshift.llm.simhash import drop_near_duplicates
from lakeshift.sources.parquet import read_dataset


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop the documents it rejects.

    Documents whose text is null or has no letters are dropped. A null ``lang`` does not cause a document to be
    dropped unless ``lang`` is null for all documents.
    """
    return drop_rejected(docs, train_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep one row per group: longest text, then lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (three-word shingles, Hamming distance of at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources_by_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the documents in standard mix order. Each is sampled zero, one or two times and is never truncated.

    Null is treated as its own source. Texts without words are never sampled, and duplicate rows count once.
    """
    return build_standard_mix(with_row_keys(docs)).rows_of(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    return bpe.encode(docs, load_standard_vocabulary()).drop("text")


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources_by_weight),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``.

    Each result is stored in the shared folder until the next one is, and the last until this process ends.
    """
    docs = read_dataset(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = workspace.allocate_scratch_folder(spark, name)
        docs = workspace.materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            workspace.discard(previous_folder)
        previous_folder = folder
    return docs
