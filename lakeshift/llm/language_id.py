"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). The model is trained with
stochastic gradient descent on a bounded sample and has a fixed size, so inference is a single scan with no shuffle.

Part of the sample is held out to calibrate two rejection criteria: low confidence in the top language, and too many
out-of-vocabulary subwords, as in a language the model was not trained on.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.llm import arrays
from lakeshift.llm.documents import sanitize_text
from lakeshift.operators.lookup import Lookup
from lakeshift.operators.ordering import top_n_per_group

UNDETERMINED = "und"

_SUBWORD_BYTES = (2, 3, 4)
_BUCKET_BITS = 18
_DIMENSIONS = 15
_PASSAGE_LENGTHS = (12, 25, 50, 100, 200, 400)
_MIN_UPDATES = 10_000
_LEARNING_RATE = 1.0
_CALIBRATION_FOLDS = 8
_CHUNK_BYTES = 1 << 13


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``embeddings`` has one row per hash bucket, ending in 1 if it was seen in training.

    Logits are multiplied by ``sharpness`` times the text's length to the power ``length_exponent``, because an
    average over more subwords is more reliable.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_exponent: float = 0.0
    min_score: float = 0.5
    min_familiarity: float = 0.0

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred``, its calibrated probability ``score``, and ``rejected``."""
        return arrays.map_texts(
            self._predict, "lang_pred string, score double, rejected boolean", text
        )

    def embed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean subword embedding and its normalized length in bytes."""
        sums = np.zeros((len(texts), _DIMENSIONS + 1))
        lengths = np.zeros(len(texts), np.int64)
        for windows, counts in arrays.iter_byte_windows(
            arrays.normalize_letters(texts), _CHUNK_BYTES
        ):
            rows = np.flatnonzero(counts)
            sums[rows] += arrays.segmented_sum(
                self.embeddings.take(_hash_subwords(windows), axis=0).sum(axis=0),
                counts[rows],
            )
            lengths += counts
        return sums / np.maximum(len(_SUBWORD_BYTES) * lengths, 1)[:, None], lengths

    def probabilities(
        self, mean_embeddings: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        scale = (
            self.sharpness
            * np.minimum(lengths, max(_PASSAGE_LENGTHS)) ** self.length_exponent
        )
        return _softmax(mean_embeddings[:, :-1] @ self.output * scale[:, None])

    def _predict(self, texts: pa.Array) -> pa.Array:
        mean_embeddings, lengths = self.embed(texts)
        probabilities = self.probabilities(mean_embeddings, lengths)
        is_scorable = np.asarray(pc.match_substring_regex(texts, r"\p{L}")) & bool(
            self.languages
        )
        predicted_labels = np.where(
            is_scorable, probabilities.argmax(axis=1), len(self.languages)
        )
        score = np.where(is_scorable, probabilities.max(axis=1), 0.0)
        return arrays.to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predicted_labels),
            score=score,
            rejected=~is_scorable
            | (score < self.min_score)
            | (mean_embeddings[:, -1] < self.min_familiarity),
        )


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 1000,
    max_documents: int = 50_000,
    min_score: float = 0.5,
    false_rejection_rate: float = 0.002,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of documents sampled by a hash of ``doc_id``.

    The sample has at most ``documents_per_language`` per language and ``max_documents`` in total. Six passages of
    12 to 400 characters are taken from each at pseudorandom offsets. Rows with no language or no letters are ignored.

    The model rejects a text if its top probability is below ``min_score``, or if its subword coverage (the fraction
    seen in training) is below the ``false_rejection_rate`` quantile of the held-out passages.
    """
    sample = _sample_passages(docs, documents_per_language, max_documents, seed)
    languages, labels = np.unique(np.asarray(sample["lang"]), return_inverse=True)
    passages = sample["passage"].combine_chunks()
    is_holdout = np.asarray(sample["rank"]) % _CALIBRATION_FOLDS == 0
    weights = _fit_sgd(
        passages.filter(~is_holdout), labels[~is_holdout], max(len(languages), 1), seed
    )
    model = LanguageModel(tuple(languages), *weights, min_score=min_score)
    if not is_holdout.any():
        return model
    return _calibrate(
        model, passages.filter(is_holdout), labels[is_holdout], false_rejection_rate
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on the full ``text``. Duplicate rows are preserved.

    A rejected text still gets its most likely language, with ties broken by code point order. A text that is null
    or has no letters is ``und`` with score 0 and is rejected, as is every text if the model has no languages.
    """
    # Stage the prediction in a column that is overwritten anyway, to avoid a name collision with a temporary column.
    predictions = docs.withColumn("lang_pred", model.predict("text"))
    return predictions.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, leaving the others unchanged."""
    return docs.filter(~model.predict("text")["rejected"])


def _sample_passages(
    docs: DataFrame, documents_per_language: int, max_documents: int, seed: int
) -> pa.Table:
    """Sample documents by id alone, to avoid sorting or shuffling their text, then extract passages from them."""
    labelled_docs = docs.filter(F.isnotnull("lang")).select(
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"), "lang", "text"
    )
    sampled_keys = (
        _lowest_hashes_per_language(labelled_docs.drop("text"), documents_per_language)
        .orderBy("rank", "lang")
        .limit(max_documents)
    )

    def extract_passage(length: int) -> Column:
        num_offsets = F.greatest(F.length("text") - length + 1, F.lit(1))
        return sanitize_text(
            F.substring(
                "text",
                (F.pmod(F.xxhash64("draw", F.lit(length)), num_offsets) + 1).cast(
                    "int"
                ),
                length,
            )
        )

    doc_passages = labelled_docs.join(
        F.broadcast(sampled_keys), ["draw", "lang"]
    ).select(
        "rank",
        "lang",
        F.array(*map(extract_passage, _PASSAGE_LENGTHS)).alias("passages"),
    )
    # Duplicate ids fan out in the join, so apply the limit again.
    limited = doc_passages.orderBy(*doc_passages.columns).limit(max_documents)
    passages = limited.select(
        "rank", "lang", F.explode("passages").alias("passage")
    ).toArrow()
    return passages.filter(pc.match_substring_regex(passages["passage"], r"\p{L}"))


def _lowest_hashes_per_language(hashes: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` lowest distinct hashes per language, with their ``rank``.

    Hashes are uniformly distributed, so the cutoff can be estimated from each language's count. Pre-filtering on it,
    with a wide safety margin, bounds the input of the ranking task however skewed the languages are.
    """
    hashes = workspace.materialize(hashes.distinct())
    with_counts = Lookup.of(hashes.groupBy("lang").count(), ["lang"]).join(hashes)
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = with_counts.filter(expected_rank <= n + 10 * (math.sqrt(n) + 3)).drop(
        "count"
    )
    return top_n_per_group(candidates, ["lang"], ["draw"], n, "rank")


def _fit_sgd(
    passages: pa.Array, labels: np.ndarray, num_classes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and output layer with SGD, using one passage per step and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    output = rng.normal(size=(_DIMENSIONS, num_classes)).astype(np.float32)
    seen = np.zeros(len(embeddings), np.float32)
    bags = _build_subword_bags(passages)
    num_updates = max(len(bags), _MIN_UPDATES) if bags else 0
    for step, example in enumerate(np.resize(rng.permutation(len(bags)), num_updates)):
        buckets, frequencies = bags[example]
        bucket_embeddings = embeddings[buckets]
        hidden = frequencies @ bucket_embeddings
        error = _softmax(hidden @ output)
        error[labels[example]] -= 1
        error *= _LEARNING_RATE * (1 - step / num_updates)
        embeddings[buckets] = bucket_embeddings - frequencies[:, None] * (
            output @ error
        )
        output -= hidden[:, None] * error
        seen[buckets] = 1
    return np.column_stack([embeddings, seen]), output


def _build_subword_bags(passages: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each passage's distinct subword hash buckets and their relative frequencies."""
    bags = []
    for chunk in arrays.iter_chunks(arrays.normalize_letters(passages)):
        for windows, lengths in arrays.iter_byte_windows(chunk):
            for subwords in np.split(
                _hash_subwords(windows), np.cumsum(lengths)[:-1], axis=1
            ):
                buckets, counts = np.unique(subwords, return_counts=True)
                bags.append(
                    (
                        buckets.astype(np.int32),
                        (counts / max(subwords.size, 1)).astype(np.float32),
                    )
                )
    return bags


def _calibrate(
    model: LanguageModel,
    passages: pa.Array,
    labels: np.ndarray,
    false_rejection_rate: float,
) -> LanguageModel:
    mean_embeddings, lengths = model.embed(passages)

    def compute_log_loss(candidate: LanguageModel) -> float:
        # Label smoothing with one pseudo-example keeps the sharpness finite when no passage is misclassified.
        losses = -np.log(candidate.probabilities(mean_embeddings, lengths) + 1e-12)
        return losses[np.arange(len(labels)), labels].sum() + losses.mean()

    grid = product(np.geomspace(0.01, 10, 25), (0.0, 0.25, 0.5, 0.75, 1.0))
    best_model = min(
        (
            replace(model, sharpness=sharpness, length_exponent=exponent)
            for sharpness, exponent in grid
        ),
        key=compute_log_loss,
    )
    # Conformal quantile: with too few passages to guarantee the rate, no text is rejected for low subword coverage.
    coverage = np.append(0.0, np.sort(mean_embeddings[:, -1]))
    return replace(
        best_model,
        min_familiarity=float(coverage[int(false_rejection_rate * len(coverage))]),
    )


def _hash_subwords(windows: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            arrays.hash_to_buckets(windows & arrays.ngram_mask(n), n, _BUCKET_BITS)
            for n in _SUBWORD_BYTES
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
