"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated, repeated until its target is reached, and split into fixed-size
token blocks. A schedule assigns the output slots to sources, and a join maps each source's n-th block to its n-th
slot. Texts are read once to compute their sizes; all later steps use only ids and sizes.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.llm.documents import join_documents, word_count
from lakeshift.llm.source_schedule import (
    with_cumulative_offsets,
    schedule_blocks,
    with_targets,
)
from lakeshift.operators.joins import null_safe_join
from lakeshift.operators.lookup import Lookup

BLOCK_TOKENS = 2048
_DOCUMENT_COLUMNS = ["doc_id", "source", "size"]


class Mix(NamedTuple):
    """A plan for mixing documents from weighted sources.

    ``documents`` has every document's ``doc_id``, ``source`` and ``size``, with its source's ``source_size`` and
    ``target``. ``pieces`` defines the mix, to be read in ``slot`` and ``slot_offset`` order: each row is a span of
    ``tokens`` tokens at offset ``start`` of a document, in a given ``epoch``. All indices are zero-based.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the number of tokens ``taken`` from each, summed over all epochs."""
        token_usage = self.pieces.groupBy(_DOCUMENT_COLUMNS).agg(
            F.sum("tokens").alias("taken")
        )
        return null_safe_join(
            self.documents, token_usage, _DOCUMENT_COLUMNS, "left"
        ).withColumn("taken", F.zeroifnull("taken"))

    def whole_documents(self) -> DataFrame:
        """Return each copy's ``doc_id``, ``epoch`` and start position, for readers that cannot split documents.

        A copy truncated by its source's target is included if at least half of its tokens are used.
        """
        aggregations = F.sum("tokens").alias("taken"), F.min(
            F.struct("slot", "slot_offset")
        ).alias("first")
        copies = self.pieces.groupBy(*_DOCUMENT_COLUMNS, "epoch").agg(*aggregations)
        return copies.filter(2 * F.col("taken") >= F.col("size")).select(
            "doc_id", "epoch", "first.*"
        )

    def rows_of(self, docs: DataFrame) -> DataFrame:
        """Return the input rows for ``whole_documents``. The mix must be planned from ``with_row_keys(docs)``.

        Each partition is a sorted, contiguous range of slots, so any run of rows preserves the source proportions.
        """
        copies, metrics = workspace.materialize_with_metrics(
            self.whole_documents(), F.max("slot").alias("last")
        )
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partition_id = _integer_divide(
            F.col("slot") * num_partitions, F.lit((metrics["last"] or 0) + 1)
        ).cast("int")
        partitioned_df = join_documents(docs, copies).repartitionById(
            num_partitions, partition_id
        )
        return partitioned_df.sortWithinPartitions("slot", "slot_offset").select(
            "row.*"
        )


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` (by default, the word count of ``text``).

    Null and negative sizes become 0. Rows are deduplicated on all three columns.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    return workspace.materialize(
        docs.select("doc_id", "source", size.alias("size")).distinct()
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``total_share`` times the total token count.

    ``sizes`` is the output of ``compute_document_sizes``, and ``weights`` has a ``weight`` per ``source``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to sources with spare capacity.
    Each source contributes its target, rounded to whole tokens, and only its last block may be partial. Null is a
    valid source. Empty documents and sources without a positive weight contribute nothing. The result is
    deterministic for a given input and ``seed``, regardless of partitioning.
    """
    if not (
        0 <= total_share < math.inf and 0 <= max_epochs < math.inf and block_tokens > 0
    ):
        raise ValueError(
            "The share and the epochs must be finite and not negative, and a block needs tokens"
        )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = null_safe_join(
        source_sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = workspace.materialize(
        weighted_sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    quota = F.least(
        F.round("target").cast("long"),
        F.floor(F.col("source_size") * float(max_epochs)),
    )
    sources = with_targets(sources, total_share, max_epochs).withColumn("quota", quota)
    slots = schedule_blocks(
        sources.withColumn("blocks", F.ceil(F.col("quota") / block_tokens))
    )

    source_lookup = Lookup.of_stored(sources, ["source"])
    sort_key = F.xxhash64(F.lit(seed), "size", "doc_id")
    shuffled_docs = with_cumulative_offsets(
        source_lookup.join(sizes.filter(F.col("size") > 0)),
        ["source"],
        sort_key,
        "size",
    )
    pieces = null_safe_join(
        _split_into_blocks(shuffled_docs, block_tokens), slots, ["source", "block"]
    )
    return Mix(
        source_lookup.join(sizes).select(*_DOCUMENT_COLUMNS, "source_size", "target"),
        pieces.select(
            "slot", "slot_offset", *_DOCUMENT_COLUMNS, "epoch", "start", "tokens"
        ),
    )


def _split_into_blocks(documents: DataFrame, block_tokens: int) -> DataFrame:
    """Return one row per document, epoch and overlapping block, up to the source's quota."""
    offset = F.col("offset")
    quota = F.col("quota")
    source_size = F.col("source_size")
    epochs = F.sequence(F.lit(0), _integer_divide(quota - 1 - offset, source_size))
    copies = documents.filter(offset < quota).withColumn("epoch", F.explode(epochs))

    doc_start = offset + F.col("epoch") * source_size
    doc_end = F.least(doc_start + F.col("size"), quota)
    block_size = F.lit(block_tokens)
    pieces = copies.withColumn(
        "block",
        F.explode(
            F.sequence(
                _integer_divide(doc_start, block_size),
                _integer_divide(doc_end - 1, block_size),
            )
        ),
    )
    block_start = F.col("block") * block_size
    piece_start = F.greatest(doc_start, block_start)
    return pieces.select(
        *_DOCUMENT_COLUMNS,
        "epoch",
        "block",
        (piece_start - block_start).alias("slot_offset"),
        (piece_start - doc_start).alias("start"),
        (F.least(doc_end, block_start + block_size) - piece_start).alias("tokens"),
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
