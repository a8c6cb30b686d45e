"""Compute each source's token target and assign its blocks to the slots of a mix.

The sources table is never assumed to be small: a crawl may have one source per host.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.operators.lookup import Lookup
from lakeshift.operators.ordering import with_running_totals

# monotonically_increasing_id() reserves this many ids for each partition.
_IDS_PER_PARTITION = 1 << 33
_HASH_RANGES_PER_PARTITION = 2


def assign_cyclic_weights(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sort_key = F.asc_nulls_last("source")
    sorted_sources = (
        df.select("source")
        .distinct()
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key)
    )
    indexed_sources = workspace.materialize(
        sorted_sources.withColumn("place", F.monotonically_increasing_id())
    )
    ranked_sources = with_running_totals(
        indexed_sources, [], "place", {"rank": F.lit(1)}, _IDS_PER_PARTITION
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to a materialized table with ``source_size`` and ``weight``.

    A budget of ``total_share`` times the total size is allocated by weight. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed until no cap is exceeded. Each iteration runs one small
    aggregation.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    is_capped, tokens_per_weight = F.lit(False), -1.0
    while True:
        total_size, capped_total, uncapped_weight = sources.agg(
            *[
                F.zeroifnull(F.sum(x))
                for x in (
                    "source_size",
                    F.when(is_capped, cap),
                    F.when(~is_capped, weight),
                )
            ]
        ).first()
        if (
            not uncapped_weight
            or (
                next_tokens_per_weight := (total_share * total_size - capped_total)
                / uncapped_weight
            )
            <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, weight * max(tokens_per_weight, 0.0))
            )
        tokens_per_weight = next_tokens_per_weight
        is_capped = weight * tokens_per_weight >= cap


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign slots 0, 1, 2, ... to sources according to their number of ``blocks``.

    Cumulative block counts give each source an interval. Slots follow the van der Corput sequence, and each is
    assigned to the source whose interval contains its point; out-of-range points are skipped. Every source gets
    exactly its number of blocks, and its share of the first ``n`` slots is proportional to within ``log2(n) + 2``.
    Returns ``slot``, ``source`` and ``block``, the slot's rank within its source.
    """
    sources = sources.select("source", "blocks").filter(F.col("blocks") > 0)
    source_count, total_blocks = sources.agg(
        F.count("*"), F.zeroifnull(F.sum("blocks"))
    ).first()
    num_bits = max(1, (total_blocks - 1).bit_length())
    # Bin the range join. With about one bin per source, a point joins two intervals on average, regardless of skew.
    bin_width = math.ceil(total_blocks / source_count) if total_blocks else 1

    def to_bin(point: Column) -> Column:
        return F.floor(point / bin_width)

    intervals = with_cumulative_offsets(
        sources, [], F.xxhash64("source", F.isnull("source")), "blocks"
    )
    low = F.col("offset")
    high = F.col("offset") + F.col("blocks")
    point = F.col("point")
    binned_intervals = intervals.withColumn(
        "cell", F.explode(F.sequence(to_bin(low), to_bin(high - 1)))
    )
    points = sources.sparkSession.range(1 << num_bits).select(
        _reverse_bits(F.col("id"), num_bits).alias("point")
    )
    candidates = Lookup.of(binned_intervals, ["cell"]).join(
        points.filter(point < total_blocks).withColumn("cell", to_bin(point))
    )
    return candidates.filter((low <= point) & (point < high)).select(
        _count_earlier_points_below(F.lit(total_blocks).cast("long"), num_bits).alias(
            "slot"
        ),
        "source",
        (
            _count_earlier_points_below(high, num_bits)
            - _count_earlier_points_below(low, num_bits)
        ).alias("block"),
    )


def with_cumulative_offsets(
    df: DataFrame, keys: Sequence[str], sort_hash: Column, size_column: str
) -> DataFrame:
    """Add ``offset``, the total size of the preceding rows in each group, ordered by a 64-bit hash."""
    num_ranges = _HASH_RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    running_totals = with_running_totals(
        df.withColumn("hash", sort_hash),
        keys,
        "hash",
        {"end": F.col(size_column)},
        (2**64 - 1) // num_ranges,
    )
    return running_totals.select(
        *df.columns, (F.col("end") - F.col(size_column)).alias("offset")
    )


def _reverse_bits(number: Column, num_bits: int) -> Column:
    """Reverse the lowest ``num_bits`` bits, giving the number's van der Corput point scaled by ``2**num_bits``."""
    return F.conv(F.reverse(F.lpad(F.bin(number), num_bits, "0")), 2, 10).cast("long")


def _count_earlier_points_below(bound: Column, num_bits: int) -> Column:
    """Count the points before ``point`` in the sequence that are less than ``bound``, to rank slots without a sort.

    For each set bit of a point, the sequence has already visited all numbers with that bit clear and the same
    lower bits. They are evenly spaced, so one division counts them.
    """
    point = F.col("point")
    return sum(
        F.getbit(point, F.lit(bit))
        * F.shiftright(bound - point % (1 << bit) + ((2 << bit) - 1), bit + 1)
        for bit in range(num_bits)
    )
