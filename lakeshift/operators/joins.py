"""Join and union helpers that the DataFrame API does not provide directly."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from lakeshift.functions.names import column


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns using null-safe equality.

    It remains an equi-join, so adaptive query execution can broadcast a small side and split skewed partitions.
    """
    key_aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to unite")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced tree of unions keeps the query plan shallow when there are hundreds of DataFrames.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )
