"""View lineage, used to identify which loaded views are stale after a table changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.catalog.relations import RELATION_KEY
from lakeshift.operators.lookup import Lookup

# Matches a quoted or bracketed identifier after FROM or JOIN.
_TABLE_REFERENCE_PATTERN = (
    r'(?i)\b(?:from|join)\p{IsWhite_Space}+("[^"]+"|`[^`]+`|\[[^\]]+\])'
)

_EDGE_KEY = ["view_id", "source_id"]


def find_direct_dependencies(relations: DataFrame) -> DataFrame:
    """Return an edge from each view to every other relation in the same schema that its definition references."""
    quoted_name = F.explode(
        F.array_distinct(
            F.regexp_extract_all("view_definition", F.lit(_TABLE_REFERENCE_PATTERN))
        )
    )
    unquoted_name = F.rtrim(F.substr("marked", F.lit(2), F.length("marked") - 2))
    references = relations.withColumn("marked", quoted_name).withColumn(
        "table_name", unquoted_name
    )
    sources = relations.withColumn("table_name", F.rtrim("table_name")).select(
        *RELATION_KEY,
        F.col("relation_id").alias("source_id"),
        F.col("view_definition").isNotNull().alias("source_is_view"),
    )
    return (
        Lookup.of_stored(sources, RELATION_KEY)
        .join(references.select(*RELATION_KEY, F.col("relation_id").alias("view_id")))
        .filter(F.col("view_id") != F.col("source_id"))
        .select(*_EDGE_KEY, F.lit(1).alias("distance"), "source_is_view")
        .distinct()
    )


def build_view_lineage(relations: DataFrame) -> DataFrame:
    """Compute the transitive closure of view dependencies, with shortest-path distances. Cycles are supported.

    Uses path doubling: once all paths up to length d are known, any longer path up to 2d is a path of exactly
    length d followed by a known one. The number of iterations is therefore logarithmic in the longest chain.
    """
    closure = workspace.materialize(find_direct_dependencies(relations))
    max_distance = 1
    while not (
        frontier := closure.filter(
            (F.col("distance") == max_distance) & F.col("source_is_view")
        )
    ).isEmpty():
        new_paths = (
            Lookup.of_stored(closure.withColumnRenamed("view_id", "via"), ["via"])
            .join(frontier.select("view_id", F.col("source_id").alias("via")))
            .filter(F.col("view_id") != F.col("source_id"))
            .groupBy(*_EDGE_KEY, "source_is_view")
            .agg((F.min("distance") + max_distance).alias("distance"))
            .join(closure.select(*_EDGE_KEY), _EDGE_KEY, "left_anti")
        )
        closure = closure.unionByName(workspace.materialize(new_paths))
        max_distance = max_distance * 2
    return closure
