"""A toxicity classifier with counterfactual regularization.

When an identity term appears mostly in toxic training examples, a plain classifier learns that the term itself is
toxic. To reduce this bias, each text with an identity term is paired with counterfactuals that substitute another
identity or a neutral word, and score differences within a pair are penalized. This is the logit pairing of Garg et
al., "Counterfactual Fairness in Text Classification through Robustness" (2019).

The model is a sparse logistic regression on words and word stems. Weights are non-negative and features are not
length-normalized, so benign text cannot dilute a toxic passage. Scoring is one scan without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.llm import arrays
from lakeshift.llm.documents import sanitize_text
from lakeshift.llm.identity_terms import IDENTITY_FAMILIES, IdentitySwapper

THRESHOLD = 0.7

_STEM_LENGTHS = (4, 5, 7)
# Chi-squared critical value for p = 0.001 with one degree of freedom.
_MIN_CHI_SQUARED = 10.83
_L1_PENALTY = 1.0
_STEPS = 400
_LEARNING_RATE = 0.3
_FEATURES_TYPE = "array<struct<term int, value double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression with one weight per term: a lower-case word, or a word prefix followed by ``-``."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1, where higher means more likely to be toxic."""
        return arrays.map_texts(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                _SparseMatrix.of_texts(texts, self.terms).times(self.weights)
                + self.bias
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 4096,
    pairing_weight: float = 5.0,
    identity_families: Sequence[Sequence[str]] = IDENTITY_FAMILIES,
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs``, joined on ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    Training uses at most ``max_examples`` full texts, sampled by a hash of their ids. The vocabulary is the identity
    terms plus up to ``max_terms`` terms most strongly associated with toxicity. ``pairing_weight`` scales the penalty
    on logit differences between a text and its counterfactuals; 0 disables it.

    Null ids and labels are ignored. Duplicate ids or texts count once, as toxic if any of their labels is. Class
    weights are balanced. With no training examples, every score is 0.5.
    """
    examples = _sample_examples(docs, labels, max_examples)
    swapper = IdentitySwapper(identity_families)
    # Exclude neutral terms. Otherwise their weights could rise with a whole identity family's at no pairing penalty.
    neutral_terms = {
        term
        for _, tokens in _extract_terms(pa.array([" ".join(swapper.neutral_words)]))
        for term in tokens.to_pylist()
    }
    terms = pa.array(
        sorted(
            {*_select_toxic_terms(examples, max_terms), *swapper.terms} - neutral_terms
        ),
        pa.string(),
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        deltas = [
            _compute_feature_deltas(text, swapper.counterfactuals(text), terms)
            for text in texts.to_pylist()
        ]
        features = _SparseMatrix.of_texts(texts, terms).as_lists()
        return arrays.to_struct_array(
            features=features, changes=pa.array(deltas, pa.list_(features.type))
        )

    feature_struct = arrays.map_texts(
        extract_features,
        f"features {_FEATURES_TYPE}, changes array<{_FEATURES_TYPE}>",
        "text",
    )
    features_df = examples.select(
        F.xxhash64("text").alias("draw"), "toxic", feature_struct.alias("described")
    )
    table = (
        features_df.select("draw", "toxic", "described.*")
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    features = table["features"].combine_chunks()
    deltas = table["changes"].combine_chunks().flatten()
    is_toxic = np.asarray(table["toxic"], bool)
    params = _fit(
        _SparseMatrix.of_lists(features),
        is_toxic,
        _SparseMatrix.of_lists(deltas),
        len(terms),
        pairing_weight,
    )
    is_nonzero = params[:-1] != 0
    return ToxicityModel(
        terms.filter(is_nonzero), params[:-1][is_nonzero], float(params[-1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the ``score`` of ``text``, and ``predicted``: 1 if the score is at least ``threshold``, otherwise 0.

    Null and empty texts score the same as a text with no vocabulary terms. Duplicate rows are preserved.
    """
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


class _SparseMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def of_texts(cls, texts: pa.Array, terms: pa.Array) -> Self:
        """Vectorize texts, using ``log2(1 + count)`` as each term's value."""
        matches = []
        for rows, tokens in _extract_terms(texts):
            codes = (
                pc.index_in(tokens.dictionary, terms)
                .fill_null(-1)
                .to_numpy()[tokens.indices.to_numpy()]
            )
            matches.append(np.stack([rows[codes >= 0], codes[codes >= 0]]))
        rows, codes, counts = arrays.count_pairs(*np.hstack(matches))
        return cls(rows, codes, np.log2(1 + counts), len(texts))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        terms, values = map(np.asarray, lists.flatten().flatten())
        return cls(
            np.asarray(pc.list_parent_indices(lists)),
            terms.astype(np.int64),
            values,
            len(lists),
        )

    def as_lists(self) -> pa.Array:
        entries = arrays.to_struct_array(
            term=self.terms.astype(np.int32), value=self.values
        )
        return arrays.group_values_by_row(self.rows, entries, self.height)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.terms], self.height)

    def transposed_times(self, errors: np.ndarray, num_terms: int) -> np.ndarray:
        return np.bincount(self.terms, self.values * errors[self.rows], num_terms)


def _extract_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """Yield row indices and dictionary-encoded terms, first for whole words and then for each stem length."""
    rows, words = arrays.split_words(arrays.normalize_letters(texts))
    words = words.dictionary_encode()
    yield rows, words
    codes = words.indices.to_numpy()
    lengths = pc.utf8_length(words.dictionary).to_numpy()
    for length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words.dictionary, 0, length)
        stems = pc.binary_join_element_wise(prefixes, "-", "").dictionary_encode()
        has_stem = (lengths >= length)[codes]
        yield rows[has_stem], stems.take(codes[has_stem])


def _compute_feature_deltas(
    text: str, counterfactuals: list[str], terms: pa.Array
) -> list[list[tuple[int, float]]]:
    """Return the nonzero feature differences between each counterfactual and the original text."""
    if not counterfactuals:
        return []
    matrix = _SparseMatrix.of_texts(pa.array([text, *counterfactuals]), terms)
    dense = np.zeros((matrix.height, len(terms)))
    dense[matrix.rows, matrix.terms] = matrix.values
    return [
        [(term, delta[term]) for term in np.flatnonzero(delta)]
        for delta in dense[1:] - dense[0]
    ]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    is_toxic = F.max(F.col("toxic").cast("boolean"))
    doc_labels = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(is_toxic.alias("toxic"))
    )
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return workspace.materialize(
        examples.groupBy(sanitize_text().alias("text")).agg(
            F.max("toxic").alias("toxic")
        )
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the terms overrepresented in toxic texts, using a chi-squared test over all examples."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in arrays.iter_row_ranges(
                arrays.unpack_texts(batch["text"])[1], arrays.CHUNK_BYTES
            ):
                is_toxic = np.asarray(batch["toxic"][start:stop])
                for rows, tokens in _extract_terms(batch["text"][start:stop]):
                    rows, codes, _ = arrays.count_pairs(rows, tokens.indices.to_numpy())
                    terms = tokens.dictionary
                    counts = [
                        np.bincount(subset, minlength=len(terms))
                        for subset in (codes, codes[is_toxic[rows]])
                    ]
                    yield pa.record_batch(
                        [terms, *counts], ["term", "texts", "toxic"]
                    ).filter(counts[0] > 0)

    num_examples, num_toxic = map(
        float, examples.agg(F.count("*"), F.count_if("toxic")).first()
    )
    partial_counts = examples.mapInArrow(
        count_document_frequencies, "term string, texts long, toxic long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_freq = F.col("texts")
    association = F.col("toxic") * num_examples - doc_freq * num_toxic
    chi_squared = F.try_divide(
        num_examples * association**2,
        doc_freq * (num_examples - doc_freq) * num_toxic * (num_examples - num_toxic),
    )
    significant_terms = term_counts.filter(
        (doc_freq > 1) & (association > 0) & (chi_squared >= _MIN_CHI_SQUARED)
    )
    return [
        row.term
        for row in significant_terms.orderBy(chi_squared.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _fit(
    features: _SparseMatrix,
    is_toxic: np.ndarray,
    deltas: _SparseMatrix,
    num_terms: int,
    pairing_weight: float,
) -> np.ndarray:
    """Fit non-negative term weights with projected Adam, and return them followed by the bias.

    The objective is the class-weighted log loss, plus an L1 penalty, plus the squared logit difference of each pair.
    """
    class_sizes = np.bincount(is_toxic, minlength=2)
    sample_weights = (len(is_toxic) / 2 / np.maximum(class_sizes, 1))[
        is_toxic.astype(int)
    ]
    weights, first_moment, second_moment = np.zeros((3, num_terms + 1))
    for step in range(1, _STEPS + 1):
        errors = sample_weights * (
            _sigmoid(features.times(weights) + weights[-1]) - is_toxic
        )
        pairing_gradient = pairing_weight * deltas.transposed_times(
            deltas.times(weights), num_terms
        )
        gradient = np.append(
            features.transposed_times(errors, num_terms)
            + _L1_PENALTY
            + pairing_gradient,
            errors.sum(),
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += max(0.05, 1 / step) * (gradient**2 - second_moment)
        weights -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + _L1_PENALTY)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
