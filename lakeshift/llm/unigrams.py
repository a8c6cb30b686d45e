"""A unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores.

Texts are ASCII lower-cased, split on ASCII whitespace and terminated by an end-of-text token. The vocabulary grows
with the corpus, so it is kept in a DataFrame. Only a fixed number of the most frequent words is sent to the tasks.
This resolves most tokens during the scan and leaves a join on rare words, which has no hot key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.functions.names import column
from lakeshift.llm import arrays
from lakeshift.llm.documents import sanitize_text

MAX_FREQUENT_WORDS = 1 << 18

_MAX_WORD_BYTES = 64
# Use larger chunks than the default, since the cost scales with the distinct words per chunk.
_CHUNK_BYTES = 4 << 20
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score")


@dataclass(frozen=True)
class UnigramModel:
    """A materialized ``count`` per ``word``. Words over 64 bytes are stored as a space plus their SHA-256 digest.

    ``tokens`` and ``distinct_tokens`` include the end-of-text token, which occurs once in each of the ``texts``.
    """

    words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def count_unigrams(docs: DataFrame) -> UnigramModel:
    """Count the tokens in the full ``text`` of every row."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in arrays.iter_chunks(batch["text"], _CHUNK_BYTES)
        ):
            _, codes, words = _words(chunk)
            yield pa.record_batch({"word": words, "count": np.bincount(codes)})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "word string, count long"
    )
    word_counts = workspace.materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocab_size, total_words = word_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    num_texts = docs.count()
    return UnigramModel(
        word_counts, num_texts, total_words + num_texts, vocab_size + (num_texts > 0)
    )


def score_unigrams(
    docs: DataFrame, model: UnigramModel, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (the in-vocabulary token count) and ``base_score``.

    The score is the sum over the tokens of log10((count + 1) / (total tokens + distinct tokens + 1)). A null or empty
    text consists of just the end-of-text token. Duplicate rows are preserved. ``max_frequent_words`` does not affect
    the result.
    """
    frequent_words = (
        model.words.orderBy(F.desc("count"), "word").limit(max_frequent_words).toArrow()
    )
    frequent_keys = frequent_words["word"].combine_chunks()
    frequent_counts = np.append(frequent_words["count"], 0)

    def score_frequent_words(texts: pa.Array) -> pa.Array:
        rows, codes, words = _words(texts)
        counts = frequent_counts[
            pc.index_in(words, frequent_keys).fill_null(-1).to_numpy()
        ]
        is_rare = (counts == 0)[codes]
        rare_rows, rare_codes, rare_counts = arrays.count_pairs(
            rows[is_rare], codes[is_rare]
        )
        rare_words = arrays.to_struct_array(
            word=words.take(rare_codes), repeats=rare_counts
        )
        return arrays.to_struct_array(
            words=np.bincount(rows, minlength=len(texts)),
            known=np.bincount(rows[~is_rare], minlength=len(texts)),
            log_counts=np.bincount(
                rows, np.log10(counts + 1)[codes], len(texts)
            ).astype(float),
            rare=arrays.group_values_by_row(rare_rows, rare_words, len(texts)),
        )

    schema = "words long, known long, log_counts double, rare array<struct<word string, repeats long>>"
    passthrough_columns = [
        column(name)
        for name in docs.columns
        if name.lower() not in ("text", *_SCORE_COLUMNS)
    ]
    partial_scores = workspace.materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            # Add a placeholder field because Parquet cannot store an empty struct.
            F.struct(*passthrough_columns, F.lit(0).alias("n_tokens")).alias("row"),
            arrays.map_texts(score_frequent_words, schema, "text", _CHUNK_BYTES).alias(
                "found"
            ),
        ).select("row_no", "row", "found.*")
    )
    rare_matches = partial_scores.select("row_no", F.inline("rare")).join(
        model.words, "word"
    )
    rare_totals = rare_matches.groupBy("row_no").agg(
        F.sum("repeats").alias("rare_known"),
        F.sum(F.col("repeats") * F.log10(F.col("count") + 1)).alias("rare_log_counts"),
    )
    num_tokens = F.col("words") + 1
    num_known = F.col("known") + F.zeroifnull("rare_known") + int(model.texts > 0)
    log_counts = (
        F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        + math.log10(model.texts + 1)
    )
    score = log_counts - num_tokens * math.log10(
        model.tokens + model.distinct_tokens + 1
    )
    row = (
        F.col("row")
        .withField("n_tokens", num_tokens)
        .withField("n_known", num_known)
        .withField("base_score", score)
    )
    return (
        partial_scores.join(rare_totals, "row_no", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts, returning each word's row index and dictionary code, and the dictionary of distinct words."""
    rows, words = arrays.split_words(pc.ascii_lower(texts))
    words = words.dictionary_encode()
    is_long = pc.greater(pc.binary_length(words.dictionary), _MAX_WORD_BYTES)
    digests = [
        " " + sha256(word.encode()).hexdigest()
        for word in words.dictionary.filter(is_long).to_pylist()
    ]
    keys = pc.replace_with_mask(
        words.dictionary, is_long, pa.array(digests, words.dictionary.type)
    )
    return rows, words.indices.to_numpy(), keys
