"""Distributed connected components for graphs of any size, including skewed graphs with high-degree nodes.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). No step increases the edge count, and even long chains converge in a few iterations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift import workspace


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, return each ``node`` with the smallest node in its component as ``root``.

    Root nodes themselves are omitted. Each iteration is materialized in the shared folder.
    """
    oriented_df = edges_df.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges_df = workspace.materialize(oriented_df.distinct())
    while not _has_converged(edges_df):
        edges_df = workspace.materialize(
            _small_star_step(workspace.materialize(_large_star_step(edges_df)))
        )
    return edges_df.withColumnRenamed("other", "root")


def salt_column(df: DataFrame, value_col: str) -> Column:
    """Return a salt that distributes the rows of a key over as many buckets as there are shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(value_col), F.lit(num_partitions))


def with_group_minimum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` per non-null ``key_col``, using salting to split skewed keys across tasks."""
    salted_df = df.withColumn("_part", salt_column(df, value_col))
    partial_min_df = salted_df.groupBy(key_col, "_part").agg(
        F.min(value_col).alias(output_col)
    )
    group_min_df = partial_min_df.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key_col))
    )
    return salted_df.join(group_min_df.hint("merge"), [key_col, "_part"]).drop("_part")


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_df = edges_df.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    neighbours_df = with_group_minimum(
        edges_df.unionByName(reversed_df), "node", "other", "smallest"
    )
    larger_df = neighbours_df.filter(F.col("other") > F.col("node"))
    return larger_df.select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("other")
    )


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    neighbours_df = with_group_minimum(edges_df, "node", "other", "smallest")
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return neighbours_df.select(
        source_node.alias("node"), F.col("smallest").alias("other")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("other", "node")).alias("is_larger", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("links"), F.sum("is_larger").alias("downward")
    )
    return (
        degrees_df.filter((F.col("downward") > 0) & (F.col("links") > 1)).count() == 0
    )
