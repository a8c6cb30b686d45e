"""Independent DuckDB SQL reference implementations of the jobs in ``queries.py``. Tests compare their results."""

from lakeshift.operators.duckdb_sql import strip_whitespace_sql

_SCHEMA_JOIN_CONDITION = """a.server_id = b.server_id AND a.table_catalog IS NOT DISTINCT FROM b.table_catalog
    AND a.table_schema IS NOT DISTINCT FROM b.table_schema"""
_TABLE_JOIN_CONDITION = f"{_SCHEMA_JOIN_CONDITION} AND a.table_name = b.table_name"
_NORMALIZED_TYPE = strip_whitespace_sql("replace(lower(table_type), 'base ', '')")

_IS_USER_OBJECT = """NOT coalesce(CASE db_system
    WHEN 'sqlserver' THEN table_catalog IN ('master', 'tempdb', 'model', 'msdb')
                       OR table_name = 'sysdiagrams' OR contains(table_name, 'DWBuildVersion')
    WHEN 'mysql' THEN table_schema IN ('performance_schema', 'information_schema', 'mysql', 'sys')
    WHEN 'postgres' THEN table_schema IN ('pg_catalog', 'information_schema', 'pgagent')
    WHEN 'duckdb' THEN table_catalog IN ('sample_data', 'system', 'temp') END, false)"""

_ENRICHED_RELATIONS = f"""(
    SELECT *, IF(db_system = 'interbase', IF(view_definition IS NULL, 'table', 'view'), {_NORMALIZED_TYPE}) AS relation_type,
           concat_ws('_', db_system, CASE WHEN db_system IN ('sqlserver', 'duckdb') THEN table_catalog
                                          WHEN db_system IN ('mysql', 'postgres') THEN table_schema END,
                     relation_type, table_name) AS target_name
    FROM (SELECT * REPLACE ({strip_whitespace_sql("table_catalog")} AS table_catalog, {strip_whitespace_sql("table_schema")} AS table_schema,
                            {strip_whitespace_sql("table_name")} AS table_name)
          FROM db_relations))"""


def _pages_to_mb(pages: str) -> str:
    return f"round(({pages})::DECIMAL(28, 0) * 0.0078125, 2)::DECIMAL(36, 2)"


USER_COLUMNS = f"""
    SELECT DISTINCT a.server_id, db_system, a.table_catalog, a.table_schema, a.table_name,
           {_NORMALIZED_TYPE} AS relation_type, column_name, ordinal_position, data_type
    FROM db_columns a JOIN (FROM db_relations WHERE {_IS_USER_OBJECT}) b ON {_TABLE_JOIN_CONDITION}
"""

LOAD_PLAN = f"""
    SELECT min(relation_id) AS relation_id, server_id, db_system, relation_type,
           concat_ws('.', IF(db_system IN ('sqlserver', 'duckdb'), table_catalog, NULL),
                     IF(db_system = 'interbase', NULL, table_schema), table_name) AS source_name,
           'Tables/' || target_name AS target_path
    FROM {_ENRICHED_RELATIONS}
    WHERE db_system IN ('sqlserver', 'mysql', 'postgres', 'interbase', 'duckdb') AND {_IS_USER_OBJECT}
    GROUP BY server_id, db_system, table_catalog, table_schema, table_name, relation_type, target_name
"""

SELECTED_FINANCE_TABLES = rf"""
    SELECT relation_id, server_id, db_system, coalesce(table_catalog, table_schema) AS database_name,
           table_schema, table_name, relation_type
    FROM {_ENRICHED_RELATIONS}
    WHERE database_name = 'finance' AND relation_type = 'table'
      AND regexp_matches(table_name, 'dim|order\.lines|\(old\)', 'i')
"""

TARGET_COLLISIONS = f"""
    SELECT relation_id, server_id, target_name, count(*) OVER same_target AS clash_size,
           min(relation_id) OVER same_target AS first_relation_id
    FROM {_ENRICHED_RELATIONS}
    WINDOW same_target AS (PARTITION BY server_id, lower(target_name))
    QUALIFY clash_size > 1
"""

SCHEMA_DRIFT = f"""
    WITH paired AS (
        SELECT db_system, a.table_name, column_name, data_type,
               (a.server_id, a.table_catalog, a.table_schema) AS source
        FROM db_columns a JOIN db_relations b ON {_TABLE_JOIN_CONDITION}),
    families AS (SELECT db_system, table_name, count(DISTINCT source) AS sources FROM paired GROUP BY ALL)
    SELECT db_system, table_name, column_name, sources, count(DISTINCT source) AS sources_with_column,
           coalesce(string_agg(DISTINCT data_type, '|' ORDER BY data_type), '') AS data_types
    FROM paired JOIN families USING (db_system, table_name)
    WHERE sources > 1
    GROUP BY ALL HAVING sources_with_column < sources OR count(DISTINCT data_type) > 1
"""

VIEW_LINEAGE = rf"""
    WITH RECURSIVE mentions AS (
        SELECT *, unnest(regexp_extract_all(
            view_definition, '(?i)\b(?:from|join)\s+("[^"]+"|`[^`]+`|\[[^\]]+\])', 1))[2:-2] AS mentioned
        FROM db_relations),
    edges AS (
        SELECT DISTINCT a.relation_id AS reader, b.relation_id AS source_id
        FROM mentions a JOIN db_relations b ON {_SCHEMA_JOIN_CONDITION} AND rtrim(a.mentioned, ' ') = rtrim(b.table_name, ' ')),
    walks AS (
        SELECT [reader, source_id] AS walk FROM edges WHERE reader <> source_id
        UNION ALL
        SELECT list_append(walk, source_id) FROM walks JOIN edges ON reader = walk[-1]
        WHERE NOT list_contains(walk, source_id))
    SELECT walk[1] AS view_id, relation_id AS source_id, min(len(walk) - 1)::INT AS distance,
           view_definition IS NOT NULL AS source_is_view
    FROM walks JOIN db_relations ON relation_id = walk[-1] GROUP BY ALL
"""

TABLE_SIZES = f"""
    SELECT relation_id, server_id, table_catalog, table_schema, table_name, num_rows,
           {_pages_to_mb("sum(total_pages)")} AS total_mb, {_pages_to_mb("sum(used_pages)")} AS used_mb,
           {_pages_to_mb("sum(total_pages) - sum(used_pages)")} AS unused_mb
    FROM db_relations JOIN db_indexes USING (relation_id) JOIN db_partitions USING (relation_id, index_no)
    JOIN db_allocations ON container_id = partition_id
    WHERE db_system = 'sqlserver' AND table_type = 'BASE TABLE' AND NOT is_shipped AND object_no > 255
      AND NOT starts_with(table_name, 'dt')
    GROUP BY relation_id, server_id, table_catalog, table_schema, table_name, num_rows
"""

TABLES_BY_SIZE = f"""
    SELECT relation_id, server_id, table_catalog, table_schema, table_name, sum(total_mb)::DECIMAL(36, 2) AS total_mb
    FROM ({TABLE_SIZES}) GROUP BY ALL
    ORDER BY server_id, table_catalog NULLS FIRST, total_mb, table_name, relation_id
"""

COLUMNS_WITH_TABLE_SIZES = f"""
    SELECT DISTINCT a.server_id, a.table_catalog, a.table_schema, a.table_name, column_name,
           'table' AS relation_type, num_rows, total_mb AS tot_mb,
           dense_rank() OVER (PARTITION BY a.server_id, a.table_catalog ORDER BY total_mb)::INT AS size_rank
    FROM (FROM (SELECT *, 'sqlserver' AS db_system FROM ({TABLE_SIZES})) WHERE {_IS_USER_OBJECT}) a
    JOIN db_columns b ON {_TABLE_JOIN_CONDITION}
    WHERE num_rows <> 0
"""
