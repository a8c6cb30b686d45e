"""Select the relations to load and derive their target names in the lake."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.text import any_of, strip

SYSTEMS = ("sqlserver", "mysql", "postgres", "interbase", "duckdb")
NAME_PARTS = ["table_catalog", "table_schema", "table_name"]
RELATION_KEY = ["server_id", *NAME_PARTS]

# The column (catalog or schema) that each system uses to namespace its relations. InterBase has none.
SCOPE_COLUMNS = {
    "sqlserver": "table_catalog",
    "mysql": "table_schema",
    "postgres": "table_schema",
    "duckdb": "table_catalog",
}

# The built-in databases or schemas of each system.
SYSTEM_SCOPES = {
    "sqlserver": ["master", "tempdb", "model", "msdb"],
    "mysql": ["performance_schema", "information_schema", "mysql", "sys"],
    "postgres": ["pg_catalog", "information_schema", "pgagent"],
    "duckdb": ["sample_data", "system", "temp"],
}


def is_user_object() -> Column:
    """Return a predicate that excludes system objects and tool tables. Null names never match an exclusion."""
    system = F.col("db_system")
    name = F.col("table_name")
    in_system_scope = any_of(
        (system == system_name) & F.col(SCOPE_COLUMNS[system_name]).isin(scopes)
        for system_name, scopes in SYSTEM_SCOPES.items()
    )
    is_tool_table = (system == "sqlserver") & (
        (name == "sysdiagrams") | name.contains("DWBuildVersion")
    )
    return ~(in_system_scope | is_tool_table).eqNullSafe(True)


def normalize_table_type(table_type: Column) -> Column:
    """Map ``BASE TABLE`` to ``table`` and ``VIEW`` to ``view``, and lowercase any other type."""
    return strip(F.replace(F.lower(table_type), F.lit("base ")))


def enrich_relations(relations: DataFrame) -> DataFrame:
    """Trim padded names and add ``relation_type``, ``database_name``, ``source_name`` and ``target_name``.

    The source name is the qualified name used to query the relation. The target name is
    ``<system>_<scope>_<type>_<name>``.
    """
    system = F.col("db_system")
    is_interbase = system == "interbase"
    inferred_type = F.when(F.col("view_definition").isNull(), "table").otherwise("view")
    relation_type = F.when(is_interbase, inferred_type).otherwise(
        normalize_table_type(F.col("table_type"))
    )
    scope = F.coalesce(
        *[
            F.when(system == system_name, F.col(part))
            for system_name, part in SCOPE_COLUMNS.items()
        ]
    )
    catalog = F.when(
        system.isin(
            [
                system_name
                for system_name, part in SCOPE_COLUMNS.items()
                if part == "table_catalog"
            ]
        ),
        scope,
    )
    return relations.withColumns(
        {part: strip(F.col(part)) for part in NAME_PARTS}
    ).withColumns(
        {
            "relation_type": relation_type,
            "database_name": F.coalesce("table_catalog", "table_schema"),
            "source_name": F.concat_ws(
                ".", catalog, F.when(~is_interbase, F.col("table_schema")), "table_name"
            ),
            "target_name": F.concat_ws("_", system, scope, relation_type, "table_name"),
        }
    )


def filter_relations(
    relations: DataFrame,
    database_name: str | None = None,
    relation_type: str | None = None,
    name_patterns: str | Sequence[str] = (),
) -> DataFrame:
    """Filter the output of ``enrich_relations`` to the rows that match all given filters.

    The database name must match exactly, while the type is case-insensitive. The relation name must contain at
    least one of the patterns, which are trimmed and matched as case-insensitive literals.
    """
    if database_name:
        relations = relations.filter(F.col("database_name") == database_name)
    if relation_type:
        relations = relations.filter(F.col("relation_type") == relation_type.lower())
    if name_patterns:
        patterns = [name_patterns] if isinstance(name_patterns, str) else name_patterns
        name = F.lower("table_name")
        relations = relations.filter(
            any_of(
                name.contains(F.lower(strip(F.lit(pattern)))) for pattern in patterns
            )
        )
    return relations


def build_load_plan(relations: DataFrame, lake_path: str = "Tables") -> DataFrame:
    """Return one row per user relation of a supported system, with its source name and target path in the lake."""
    loadable = enrich_relations(relations).filter(
        F.col("db_system").isin(*SYSTEMS) & is_user_object()
    )
    target_path = F.concat(F.lit(lake_path.rstrip("/") + "/"), "target_name").alias(
        "target_path"
    )
    return (
        loadable.groupBy(
            *RELATION_KEY, "db_system", "relation_type", "source_name", "target_name"
        )
        .agg(F.min("relation_id").alias("relation_id"))
        .select(
            "relation_id",
            "server_id",
            "db_system",
            "relation_type",
            "source_name",
            target_path,
        )
    )


def find_target_collisions(relations: DataFrame) -> DataFrame:
    """Find relations on the same server whose target names match case-insensitively and would overwrite each other."""
    targets = enrich_relations(relations).select(
        "relation_id",
        "server_id",
        "target_name",
        F.lower("target_name").alias("folded_name"),
    )
    name_counts = targets.groupBy("server_id", "folded_name").agg(
        F.count("*").alias("clash_size"),
        F.min("relation_id").alias("first_relation_id"),
    )
    return targets.join(
        name_counts.filter(F.col("clash_size") > 1), ["server_id", "folded_name"]
    ).select(
        "relation_id", "server_id", "target_name", "clash_size", "first_relation_id"
    )
