"""Join a large, possibly skewed table with a narrow lookup table that has about one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.functions.names import quote_identifier
from lakeshift.operators.joins import null_safe_join

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64

# A key with at least this fraction of the rows is hot, so there are at most 200 hot keys.
_HOT_KEY_FRACTION = 0.005
_SALT_BUCKETS = 1024


def estimate_broadcast_size(*columns: Column | str) -> Column:
    """Return an aggregate that estimates the broadcast size of the columns in bytes."""
    return F.zeroifnull(
        F.sum(F.octet_length(F.to_json(F.struct(*columns))) + _ROW_OVERHEAD_BYTES)
    )


@dataclass(frozen=True)
class Lookup:
    """The lookup side of a join, and whether it is small enough to broadcast.

    Adaptive query execution would only detect that after shuffling the large side. It also does not split a hot
    key when an aggregation follows, or when that key's rows compress too well to register as skew.
    """

    rows: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a lookup by materializing the rows and estimating their size in the same pass."""
        materialized_df, metrics = workspace.materialize_with_metrics(
            rows,
            estimate_broadcast_size(*map(quote_identifier, rows.columns)).alias("size"),
        )
        return cls.of_size(materialized_df, keys, metrics["size"])

    @classmethod
    def of_stored(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a lookup from rows that are cheap to re-read, scanning them to estimate their size."""
        return cls.of_size(
            rows, keys, rows.agg(estimate_broadcast_size("*")).first()[0]
        )

    @classmethod
    def of_size(cls, rows: DataFrame, keys: Sequence[str], size: int) -> Self:
        """Build a lookup using a size already computed with ``estimate_broadcast_size``."""
        return cls(rows, keys, size <= MAX_BROADCAST_BYTES)

    def join(self, large_df: DataFrame, how: str = "inner") -> DataFrame:
        """Run ``null_safe_join(large_df, rows)``, broadcasting the lookup if it fits and salting hot keys otherwise."""
        if self.is_small:
            return null_safe_join(large_df, F.broadcast(self.rows), self.keys, how)
        key_hash = F.xxhash64(
            *[
                F.col(quote_identifier(key)).cast(large_df.schema[key].dataType)
                for key in self.keys
            ]
        )
        (hot_key_hashes,) = (
            large_df.select(key_hash.alias("key"))
            .freqItems(["key"], _HOT_KEY_FRACTION)
            .first()
        )
        num_salts = F.when(key_hash.isin(hot_key_hashes), _SALT_BUCKETS).otherwise(1)
        # Salt by input partition so a hot key's rows stay distributed, and replicate its lookup row for each salt.
        salted_df = large_df.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return null_safe_join(
            salted_df, replicated_df, [*self.keys, "_salt"], how
        ).drop("_salt")
