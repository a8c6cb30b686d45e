"""An online bitwise context-mixing model, based on Mahoney, "Adaptive Weighing of Context Models" (2005).

Each bit is predicted in three steps:

1. Each context order keeps exact counts of zeros and ones, keyed by the preceding bytes and the bits of the
   current byte seen so far. The log-odds of those counts form one mixer input.
2. A gate selects a weight set based on the longest previously seen context and its frequency. A sigmoid converts
   the weighted sum of the inputs to a probability.
3. An adaptive probability map (APM) refines that probability using the outcomes of similar past predictions.

The unit of work is an *n-gram*: a byte and its longest context, packed into one integer. Identical n-grams get
identical predictions, so they are deduplicated first and all bit counts are derived from the n-gram counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from lakeshift.llm import arrays

ORDERS = (0, 1, 2, 3, 4, 5)
NGRAM_MASK = arrays.ngram_mask(max(ORDERS) + 1)
NGRAM_BATCH_SIZE = 1024

_PRIOR = np.float32(0.4)
_COUNT_LEVELS = 8
_NUM_GATES = (len(ORDERS) + 1) * _COUNT_LEVELS
_LEARNING_RATE = 0.03
_MAX_LOGIT = 12
_KNOTS = np.arange(-_MAX_LOGIT, _MAX_LOGIT + 2)
_MAP_MEMORY = 500
_MIN_PROBABILITY = 1e-6
_MIN_STEPS = 64
_NGRAMS_PER_CHUNK = 1 << 20
_BIT_POSITIONS = np.arange(7, -1, -1)
_CACHE_BITS = 21


class _Prediction(NamedTuple):
    """Intermediate values used to compute the probability that each bit is 1."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    toward_next_knot: np.ndarray
    refined: np.ndarray


class OrderCounts(NamedTuple):
    """Sorted keys (a full context plus a byte) for one context order, with prefix sums of their counts."""

    keys: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, order: int, ngrams: np.ndarray, frequencies: np.ndarray) -> Self:
        keys, counts = _sum_by_key(ngrams & arrays.ngram_mask(order + 1), frequencies)
        return cls(keys.view(np.int64), arrays.lengths_to_offsets(counts))

    def zeros_and_ones(self, keys: np.ndarray) -> np.ndarray:
        """Return zero and one counts for each key bit. Keys sharing a prefix are adjacent, so a bit splits a range."""
        keys = keys.view(np.int64)[:, None]
        boundaries = np.hstack(
            [
                keys & ~0xFF,
                (keys >> _BIT_POSITIONS | 1) << _BIT_POSITIONS,
                (keys | 0xFF) + 1,
            ]
        )
        low, *splits, high = self.totals[self.keys.searchsorted(boundaries)].T
        counts = np.empty((2, 8, len(keys)), np.float32)
        for bit_index, (split, is_one) in enumerate(
            zip(splits, (keys >> _BIT_POSITIONS & 1).T == 1)
        ):
            counts[0, bit_index], counts[1, bit_index] = split - low, high - split
            low = np.where(is_one, split, low)
            high = np.where(is_one, high, split)
        return counts.reshape(2, -1)


@dataclass
class ContextMixer:
    """A context-mixing model with counts per order, weights per order and gate, and an APM per partial byte."""

    counts: list[OrderCounts]
    weights: np.ndarray
    refinements: np.ndarray

    @classmethod
    def untrained(cls, counts: list[OrderCounts]) -> Self:
        """Create a model with uniform weights across orders and an identity APM."""
        return cls(
            counts,
            np.full((len(ORDERS), _NUM_GATES), 1 / len(ORDERS), np.float32),
            np.tile(_sigmoid(_KNOTS), 256).astype(np.float32),
        )

    def cost(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the coding cost, in bits, of the last byte of each n-gram."""
        costs = np.empty(len(ngrams))
        for start in range(0, len(ngrams), NGRAM_BATCH_SIZE):
            pred = self._predict(ngrams[start : start + NGRAM_BATCH_SIZE])
            prob_one = np.clip(
                (pred.mixed + pred.refined) / 2, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
            )
            byte_probs = (
                np.where(pred.bits, prob_one, 1 - prob_one)
                .reshape(8, -1)
                .prod(axis=0, dtype=np.float64)
            )
            costs[start : start + NGRAM_BATCH_SIZE] = -np.log2(byte_probs)
        return costs

    def learn(self, ngrams: np.ndarray, frequencies: np.ndarray) -> None:
        """Train in mini-batches on distinct n-grams and their frequencies, which must already be in ``counts``.

        The weights and the APM are trained on leave-one-out predictions, which exclude the predicted byte from the
        counts, so each order is weighted by how well it predicts unseen data.
        """
        frequencies = frequencies.astype(np.float32)
        stride = min(max(len(ngrams) // NGRAM_BATCH_SIZE + 1, _MIN_STEPS), len(ngrams))
        for i in range(stride):
            pred = self._predict(ngrams[i::stride], leave_out=True)
            bit_frequencies = np.tile(frequencies[i::stride], 8)
            self._adapt_weights(pred, bit_frequencies)
            self._adapt_map(pred, bit_frequencies)

    def _predict(self, ngrams: np.ndarray, leave_out: bool = False) -> _Prediction:
        """Predict the bits of each n-gram's last byte, ordered as all first bits, then all second bits, and so on."""
        with_sentinel = (ngrams & np.uint64(0xFF)).view(np.int64) | 0x100
        shifts = _BIT_POSITIONS[:, None]
        bits = (with_sentinel >> shifts & 1).reshape(-1)
        partial_bytes = (with_sentinel >> shifts + 1).reshape(-1)
        order_counts = [
            self.counts[order].zeros_and_ones(ngrams & arrays.ngram_mask(order + 1))
            for order in ORDERS
        ]
        zeros, ones = np.stack(order_counts, axis=1)
        if leave_out:
            zeros = zeros - (bits == 0)
            ones = ones - (bits == 1)
        inputs = np.log((ones + _PRIOR) / (zeros + _PRIOR))

        context_counts = zeros + ones
        depth = np.zeros(len(bits), np.int64)
        min_counts = context_counts[0]
        for order, counts in enumerate(context_counts):
            is_match = (counts > 0) & (depth == order)
            depth += is_match
            min_counts = np.where(is_match, np.minimum(min_counts, counts), min_counts)
        gates = depth * _COUNT_LEVELS + np.minimum(
            np.frexp(min_counts)[1], _COUNT_LEVELS - 1
        )
        logits = np.clip(
            (inputs * self.weights.take(gates, axis=1)).sum(axis=0),
            -_MAX_LOGIT,
            _MAX_LOGIT,
        )

        logit_floor = np.floor(logits)
        knots = partial_bytes * len(_KNOTS) + logit_floor.astype(np.int64) + _MAX_LOGIT
        fraction = logits - logit_floor
        refined = (
            self.refinements[knots] * (1 - fraction)
            + self.refinements[knots + 1] * fraction
        )
        return _Prediction(
            bits, inputs, gates, _sigmoid(logits), knots, fraction, refined
        )

    def _adapt_weights(self, pred: _Prediction, frequencies: np.ndarray) -> None:
        """Apply one gradient descent step to each gate's weights to reduce the mean coding cost of its bits."""
        errors = frequencies * (pred.bits - pred.mixed)
        rates = _LEARNING_RATE / (np.bincount(pred.gates, frequencies, _NUM_GATES) + 16)
        for weights, inputs in zip(self.weights, pred.inputs):
            weights += rates * np.bincount(pred.gates, errors * inputs, _NUM_GATES)

    def _adapt_map(self, pred: _Prediction, frequencies: np.ndarray) -> None:
        """Update the APM knot nearest to each prediction by its error. Knots with more samples take larger steps."""
        nearest_knots = pred.knots + (pred.toward_next_knot > 0.5)
        num_knots = len(self.refinements)
        errors = np.bincount(
            nearest_knots, frequencies * (pred.bits - pred.refined), num_knots
        )
        self.refinements += errors / (
            20 * np.bincount(nearest_knots, frequencies, num_knots) + _MAP_MEMORY
        )
        self.refinements.clip(0, 1, out=self.refinements)


def iter_ngram_counts(
    window_batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the entire input into chunks that fit in memory and yield each chunk's distinct n-grams and counts."""
    ngrams = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for windows in window_batches:
        new_ngrams, new_counts = np.unique(windows & NGRAM_MASK, return_counts=True)
        ngrams, counts = _sum_by_key(
            np.append(ngrams, new_ngrams), np.append(counts, new_counts)
        )
        if len(ngrams) >= _NGRAMS_PER_CHUNK:
            yield ngrams, counts
            ngrams, counts = ngrams[:0], counts[:0]
    if len(ngrams):
        yield ngrams, counts


class CostCache:
    """A direct-mapped cache over sorted n-grams and their costs. Lookups return NaN for unknown n-grams."""

    def __init__(self, ngrams: np.ndarray, costs: np.ndarray) -> None:
        self._grams, self._costs = ngrams, costs
        self._entries: np.ndarray | None = None

    def cost(self, windows: np.ndarray) -> np.ndarray:
        if self._entries is None:
            self._entries = np.full(
                1 << _CACHE_BITS,
                np.array((~NGRAM_MASK, 0), [("gram", "u8"), ("cost", "f8")]),
            )
        ngrams = windows & NGRAM_MASK
        entries = self._entries.take(self._place(ngrams))
        misses = np.flatnonzero(entries["gram"] != ngrams)
        uncached_ngrams, inverse = np.unique(ngrams[misses], return_inverse=True)
        new_entries = np.rec.fromarrays(
            [uncached_ngrams, self._search(uncached_ngrams)], self._entries.dtype
        )
        self._entries[self._place(uncached_ngrams)] = new_entries
        entries["cost"][misses] = new_entries["cost"][inverse]
        return entries["cost"]

    def _search(self, ngrams: np.ndarray) -> np.ndarray:
        if not len(self._grams):
            return np.full(len(ngrams), np.nan)
        indices = self._grams.searchsorted(ngrams).clip(max=len(self._grams) - 1)
        return np.where(self._grams[indices] == ngrams, self._costs[indices], np.nan)

    def _place(self, ngrams: np.ndarray) -> np.ndarray:
        return arrays.hash_to_buckets(ngrams, len(ORDERS), _CACHE_BITS)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
