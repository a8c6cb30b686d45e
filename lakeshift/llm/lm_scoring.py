"""Score texts with a byte-level context-mixing language model trained on a corpus.

The n-gram counts grow with the corpus, so they are kept in a DataFrame with one row per distinct n-gram. N-grams are
sharded by the last three bytes of their context, so each shard holds all their counts of order three and up. The
number of shards grows with the table. Lower-order counts are bounded by the alphabet size and are broadcast. Each
shard learns mixer weights and a refinement map online, and Spark averages them. The model is frozen during scoring,
so a text's score does not depend on other rows or on partitioning.

Texts are normalized by lower-casing ASCII letters, joining the words with single spaces and appending a newline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.functions.names import column
from lakeshift.llm import arrays
from lakeshift.llm.context_mixer import (
    NGRAM_MASK,
    ORDERS,
    ContextMixer,
    CostCache,
    OrderCounts,
    iter_ngram_counts,
)
from lakeshift.llm.documents import sanitize_text

MAX_FREQUENT_NGRAMS = 1 << 21
NGRAMS_PER_SHARD = 1 << 19

_SHARD_ORDER = 3
_CHUNK_BYTES = 1 << 17
_ROWS_PER_BATCH = 1 << 16
_NGRAM_SCHEMA = "gram long, repeats long"
# Multiples of a power of two sum exactly, so scores do not depend on aggregation order.
_COST_UNIT = 2.0**-26


@dataclass(frozen=True)
class ByteModel:
    """Materialized n-gram counts, broadcast low-order counts, and the learned weights and refinement map."""

    grams: DataFrame
    shards: int
    low_orders: Broadcast
    weights: np.ndarray
    refinements: np.ndarray


def train_context_mixer(
    docs: DataFrame, grams_per_shard: int = NGRAMS_PER_SHARD
) -> ByteModel:
    """Train a model on the full ``text`` of every row, including duplicate rows.

    Rare contexts are not pruned, and each task holds about ``grams_per_shard`` n-grams. Empty input returns an
    untrained model with a cost of eight bits per byte.
    """
    if grams_per_shard < 1:
        raise ValueError("A shard needs at least one gram")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            _normalize_texts(chunk)
            for batch in batches
            for chunk in arrays.iter_chunks(batch["text"])
        )
        for ngrams, counts in iter_ngram_counts(
            windows
            for chunk in chunks
            for windows, _ in arrays.iter_byte_windows(chunk)
        ):
            yield from pa.table(
                {"gram": ngrams.view(np.int64), "repeats": counts}
            ).to_batches(_ROWS_PER_BATCH)

    total_count = F.sum("repeats").alias("repeats")
    ngram_counts = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(count_ngrams, _NGRAM_SCHEMA)
        .groupBy("gram")
        .agg(total_count)
    )
    ngrams_df, metrics = workspace.materialize_with_metrics(
        ngram_counts, F.count("*").alias("grams"), total_count
    )
    suffix_counts = ngrams_df.groupBy(
        F.col("gram").bitwiseAND(int(arrays.ngram_mask(_SHARD_ORDER))).alias("gram")
    ).agg(total_count)
    sorted_suffix_counts = _sort_ngrams(suffix_counts.toArrow().to_batches())
    # Broadcast plain arrays, since this package may not be installed on the executors.
    low_orders = docs.sparkSession.sparkContext.broadcast(
        [
            tuple(OrderCounts.of(order, *sorted_suffix_counts))
            for order in ORDERS[:_SHARD_ORDER]
        ]
    )
    untrained = ContextMixer.untrained([])
    num_shards = metrics["grams"] // grams_per_shard + 1
    if not metrics["grams"]:
        return ByteModel(
            ngrams_df, num_shards, low_orders, untrained.weights, untrained.refinements
        )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, counts = _sort_ngrams(list(batches))
        mixer = ContextMixer.untrained(_build_shard_counts(low_orders, ngrams, counts))
        mixer.learn(ngrams, counts)
        weighted_params = (
            np.append(mixer.weights, mixer.refinements).astype(float) * counts.sum()
        )
        yield pa.record_batch(
            {"place": np.arange(len(weighted_params)), "value": weighted_params}
        )

    shard_params = ngrams_df.repartition(num_shards, _shard_key()).mapInArrow(
        train_shard, "place long, value double"
    )
    param_sums = (
        shard_params.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    weights, refinements = np.split(
        (param_sums / metrics["repeats"]).astype(np.float32), [untrained.weights.size]
    )
    return ByteModel(
        ngrams_df,
        num_shards,
        low_orders,
        weights.reshape(untrained.weights.shape),
        refinements,
    )


def score_texts(
    docs: DataFrame,
    model: ByteModel,
    max_frequent_ngrams: int = MAX_FREQUENT_NGRAMS,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``score``, the log10 probability of the full ``text``, and ``bits_per_byte``.

    A null, empty or blank text consists of just the one-byte end-of-text marker. Duplicate rows are preserved. The
    costs of up to ``max_frequent_ngrams`` n-grams are broadcast and the rest are computed on their shards; this limit
    does not affect the result. If ``keep_text`` is false, ``text`` is dropped to avoid materializing and shuffling it.
    """
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        {"arrays": _collect_frequent_ngram_costs(model, max_frequent_ngrams)}
    )

    def score_frequent_ngrams(texts: pa.Array) -> pa.Array:
        # Workers keep broadcast values between tasks, so storing the cache there lets later tasks reuse it.
        cost_cache = broadcast_costs.value.setdefault(
            "costs", CostCache(*broadcast_costs.value["arrays"])
        )
        texts = _normalize_texts(texts)
        bits = np.zeros(len(texts))
        rare_rows = []
        rare_ngrams = []
        for windows, lengths in arrays.iter_byte_windows(texts, _CHUNK_BYTES):
            costs = cost_cache.cost(windows)
            misses = np.flatnonzero(np.isnan(costs))
            costs[misses] = 0
            bits += arrays.segmented_sum(costs, lengths)
            rare_rows.append(np.cumsum(lengths).searchsorted(misses, "right"))
            rare_ngrams.append((windows[misses] & NGRAM_MASK).view(np.int64))
        misses = arrays.group_values_by_row(
            np.concatenate(rare_rows), pa.array(np.concatenate(rare_ngrams)), len(texts)
        )
        return arrays.to_struct_array(
            bytes=pc.binary_length(texts).cast(pa.int64()), bits=bits, rare=misses
        )

    excluded_columns = ("score", "bits_per_byte", *([] if keep_text else ["text"]))
    passthrough_columns = [
        column(name) for name in docs.columns if name.lower() not in excluded_columns
    ]
    partial_scores = workspace.materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            # Add a placeholder field because Parquet cannot store an empty struct.
            F.struct(*passthrough_columns, F.lit(0).alias("score")).alias("row"),
            arrays.map_texts(
                score_frequent_ngrams,
                "bytes long, bits double, rare array<long>",
                "text",
            ).alias("found"),
        ).select("row_no", "row", "found.*")
    )
    rare_costs = _costs(
        model, partial_scores.select("row_no", F.explode("rare").alias("gram"))
    )
    rare_totals = rare_costs.groupBy("row_no").agg(F.sum("cost").alias("rare_bits"))
    bits = F.col("bits") + F.zeroifnull("rare_bits")
    row = (
        F.col("row")
        .withField("score", -bits * math.log10(2))
        .withField("bits_per_byte", bits / F.col("bytes"))
    )
    scored_df = (
        partial_scores.join(rare_totals.hint("merge"), "row_no", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
    template_df = (docs if keep_text else docs.drop("text")).withColumns(
        {"score": F.lit(0), "bits_per_byte": F.lit(0)}
    )
    return scored_df.select(*map(column, template_df.columns))


def _collect_frequent_ngram_costs(
    model: ByteModel, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` of the most frequent n-grams, sorted, and their costs.

    The frequency cutoff comes from a histogram, which avoids sorting the full table.
    """
    frequency_bucket = F.floor(8 * F.log2("repeats"))
    cutoff_bucket, running_count = -1, 0
    for bucket, ngram_count in sorted(
        model.grams.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (running_count := running_count + ngram_count) > limit:
            cutoff_bucket = bucket
            break
    frequent_ngrams = model.grams.filter(frequency_bucket > cutoff_bucket).select(
        F.col("gram").alias("row_no"), "gram"
    )
    costs = _costs(model, frequent_ngrams).toArrow().sort_by("row_no")
    return costs["row_no"].to_numpy().view(np.uint64), costs["cost"].to_numpy()


def _costs(model: ByteModel, queries: DataFrame) -> DataFrame:
    """Return ``row_no`` and the ``cost`` in bits of ``gram`` for each row of ``queries``."""
    low_orders = model.low_orders
    weights = model.weights
    refinements = model.refinements

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_batches, mixer = [], None
        for batch in batches:
            query_start = batch["row_no"].null_count
            if query_start:
                count_batches.append(batch[:query_start])
            if query_start < len(batch):
                mixer = mixer or ContextMixer(
                    _build_shard_counts(low_orders, *_sort_ngrams(count_batches)),
                    weights,
                    refinements,
                )
                ngrams, codes = np.unique(
                    batch["gram"][query_start:].to_numpy().view(np.uint64),
                    return_inverse=True,
                )
                costs = np.round(mixer.cost(ngrams) / _COST_UNIT) * _COST_UNIT
                yield pa.record_batch(
                    {"row_no": batch["row_no"][query_start:], "cost": costs[codes]}
                )

    num_partitions = max(
        model.shards, queries.sparkSession.sparkContext.defaultParallelism
    )
    combined_df = model.grams.unionByName(
        queries, allowMissingColumns=True
    ).repartition(num_partitions, _shard_key())
    # Sort count rows first, so each task can build its mixer and then stream the queries grouped by n-gram.
    sorted_df = combined_df.sortWithinPartitions(
        F.when(F.col("row_no").isNull(), -1).otherwise(F.col("gram"))
    )
    return sorted_df.mapInArrow(score_partition, "row_no long, cost double")


def _shard_key() -> Column:
    return F.shiftright("gram", 8).bitwiseAND(int(arrays.ngram_mask(_SHARD_ORDER)))


def _build_shard_counts(
    low_orders: Broadcast, ngrams: np.ndarray, counts: np.ndarray
) -> list[OrderCounts]:
    high_orders = [
        OrderCounts.of(order, ngrams, counts) for order in ORDERS[_SHARD_ORDER:]
    ]
    return [*(OrderCounts(*fields) for fields in low_orders.value), *high_orders]


def _sort_ngrams(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = (
        np.concatenate(
            [np.empty(0, np.int64), *(batch[name].to_numpy() for batch in batches)]
        )
        for name in ("gram", "repeats")
    )
    sort_indices = np.argsort(ngrams)
    return ngrams[sort_indices].view(np.uint64), counts[sort_indices]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    rows, words = arrays.split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(arrays.group_values_by_row(rows, words, len(texts)), " ")
    return pc.binary_join_element_wise(joined, "\n", "")
