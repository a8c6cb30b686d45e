"""What the jobs in ``queries.py`` return, stated independently in DuckDB's SQL. The tests compare the two.

These take the plain way wherever the jobs take a scalable one, such as replaying the log for each version.
"""

from lakeshift.deals.duckdb_sql import DEAL_TEXT_COLUMNS
from lakeshift.deals.model import RAW_COLUMN_NAMES

_TABLE_KEY = "lake_id, table_name"
_FILE_KEY = f"{_TABLE_KEY}, file_path"
_ORDER_BY_LATEST = "ORDER BY commit_version DESC, line_no DESC"


def _replay_log_sql(log: str) -> str:
    return f"""
    WITH lines AS (
        SELECT *, CASE WHEN json_valid(action_json) AND starts_with(ltrim(action_json), '{{')
                       THEN action_json END AS line
        FROM {log}),
    verdicts AS (
        SELECT {_TABLE_KEY}, min(commit_version) AS first_version, max(commit_version) AS last_version,
               max(commit_version) + 1 - count(DISTINCT commit_version) AS missing_versions,
               count(*) - count(line) AS bad_lines,
               max((line ->> '$.protocol.minReaderVersion')::INT) AS reader_version,
               first_version = 0 AND missing_versions = 0 AND bad_lines = 0
                   AND coalesce(reader_version, 1) <= 1 AS readable
        FROM lines GROUP BY {_TABLE_KEY}),
    sound AS (SELECT {_TABLE_KEY}, last_version FROM verdicts WHERE readable),
    actions AS (
        SELECT {_TABLE_KEY}, commit_version, line_no, line,
               url_decode(coalesce(line ->> '$.add.path', line ->> '$.remove.path')) AS file_path,
               (line ->> '$.add.path') IS NOT NULL AS is_add, (line ->> '$.add.size')::BIGINT AS size_bytes,
               line ->> '$.add.stats' AS stats, try((stats ->> '$.numRecords')::BIGINT) AS num_records
        FROM lines WHERE file_path IS NOT NULL),
    last_actions AS (FROM actions QUALIFY row_number() OVER (PARTITION BY {_FILE_KEY} {_ORDER_BY_LATEST}) = 1),
    live AS (FROM last_actions WHERE is_add),
    versions AS (SELECT DISTINCT {_TABLE_KEY}, commit_version AS version FROM lines),
    live_at AS (
        FROM (FROM versions JOIN actions USING ({_TABLE_KEY}) WHERE commit_version <= version
              QUALIFY row_number() OVER (PARTITION BY {_FILE_KEY}, version {_ORDER_BY_LATEST}) = 1)
        WHERE is_add),
    commits AS (
        SELECT {_TABLE_KEY}, commit_version, arg_min(line ->> '$.commitInfo', line_no) AS info,
               epoch_ms((info ->> '$.timestamp')::BIGINT) AS committed_at, info ->> '$.operation' AS operation,
               count(line ->> '$.add.path') AS files_added, count(line ->> '$.remove.path') AS files_removed
        FROM lines GROUP BY {_TABLE_KEY}, commit_version),
    metadata AS (
        SELECT {_TABLE_KEY}, commit_version, line_no,
               try(json_extract(line ->> '$.metaData.schemaString', '$.fields[*]')) AS fields,
               line ->> '$.metaData.partitionColumns[*]' AS partition_columns
        FROM lines WHERE (line ->> '$.metaData') IS NOT NULL),
    last_metadata AS (FROM metadata QUALIFY row_number() OVER (PARTITION BY {_TABLE_KEY} {_ORDER_BY_LATEST}) = 1),
    stored AS (
        SELECT DISTINCT {_TABLE_KEY}, item_path[length(table_name) + 9:] AS file_path,
               size_bytes AS stored_bytes, modified_at, true AS is_stored
        FROM lake_listing JOIN verdicts USING (lake_id)
        WHERE NOT is_directory AND starts_with(item_path, 'Tables/' || table_name || '/'))"""


def _megabytes_sql(size: str) -> str:
    return f"((coalesce({size}, 0) * 200 + 1048576) // 2097152)::DECIMAL(34, 0) * 0.01"


def _unpivot_sql(rows: str) -> str:
    return f"(FROM {rows} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({DEAL_TEXT_COLUMNS})))"


_FIELD_TYPE = "coalesce(field ->> '$.type.type', field ->> '$.type')"

REPLAYED_LOG = _replay_log_sql("lake_log")

LOG_VALIDATION = f"{REPLAYED_LOG} SELECT * FROM verdicts"

LIVE_FILES = f"""{REPLAYED_LOG}
    SELECT {_FILE_KEY}, commit_version AS added_version, size_bytes,
           epoch_ms((line ->> '$.add.modificationTime')::BIGINT) AS modified_at, num_records
    FROM live
"""

CURRENT_ROWS = f"""{REPLAYED_LOG}
    SELECT {_TABLE_KEY}, last_version AS commit_version, line ->> '$.add.partitionValues.Month' AS partition_month,
           {DEAL_TEXT_COLUMNS}
    FROM lake_rows JOIN live USING ({_FILE_KEY}) JOIN sound USING ({_TABLE_KEY})
"""

ROWS_AT_VERSION_2 = f"""{_replay_log_sql("(FROM lake_log WHERE commit_version BETWEEN 0 AND 2)")}
    SELECT {_TABLE_KEY}, {DEAL_TEXT_COLUMNS}
    FROM lake_rows JOIN live USING ({_FILE_KEY}) JOIN sound USING ({_TABLE_KEY})
    ANTI JOIN (FROM live ANTI JOIN lake_rows USING ({_FILE_KEY})) USING ({_TABLE_KEY})
    WHERE last_version = 2
"""

ROWS_ON_FIRST_OF_MAY = f"""{REPLAYED_LOG},
    chosen AS (
        SELECT {_TABLE_KEY}, max(commit_version) AS version FROM commits JOIN sound USING ({_TABLE_KEY})
        WHERE committed_at <= TIMESTAMP '2024-05-01' GROUP BY ALL),
    needed AS (SELECT {_FILE_KEY}, version FROM live_at JOIN chosen USING ({_TABLE_KEY}, version))
    SELECT {_TABLE_KEY}, version AS commit_version, {DEAL_TEXT_COLUMNS}
    FROM lake_rows JOIN needed USING ({_FILE_KEY})
    ANTI JOIN (FROM needed ANTI JOIN lake_rows USING ({_FILE_KEY})) USING ({_TABLE_KEY})
"""

LATEST_ROW_CHANGES = f"""{REPLAYED_LOG}
    SELECT {_TABLE_KEY}, last_version AS commit_version, {DEAL_TEXT_COLUMNS},
           count(*) FILTER (version = last_version - 1) AS copies_before,
           count(*) FILTER (version = last_version) AS copies_after
    FROM lake_rows JOIN live_at USING ({_FILE_KEY}) JOIN sound USING ({_TABLE_KEY})
    GROUP BY ALL HAVING copies_before <> copies_after
"""

# With exact distinct counts, which the job only estimates.
CURRENT_COLUMN_PROFILES = f"""
    SELECT {_TABLE_KEY}, column_name, count(*) AS num_rows, count(*) - count(value) AS null_count,
           min(value) AS min_value, max(value) AS max_value, count(DISTINCT value) AS approx_unique
    FROM {_unpivot_sql(f"({CURRENT_ROWS})")} GROUP BY ALL
"""

COMMIT_HISTORY = f"""{REPLAYED_LOG}
    SELECT {_TABLE_KEY}, commit_version, committed_at, operation, info ->> '$.operationParameters.mode' AS write_mode,
           info ->> '$.operationParameters.partitionBy' AS partition_by,
           info ->> '$.clientVersion' AS client_version, files_added, files_removed
    FROM commits
"""

FIVE_LATEST_COMMITS = f"""{REPLAYED_LOG}
    SELECT {_TABLE_KEY}, commit_version,
           row_number() OVER (PARTITION BY {_TABLE_KEY} ORDER BY commit_version DESC)::INT AS recency,
           committed_at, operation
    FROM commits QUALIFY recency <= 5
"""

VERSION_GROWTH = f"""{REPLAYED_LOG},
    totals AS (
        SELECT {_TABLE_KEY}, version AS commit_version, count(file_path) AS live_files,
               coalesce(sum(size_bytes), 0)::BIGINT AS live_bytes
        FROM versions LEFT JOIN live_at USING ({_TABLE_KEY}, version) GROUP BY ALL)
    SELECT *, live_bytes - lag(live_bytes, 1, 0) OVER (PARTITION BY {_TABLE_KEY} ORDER BY commit_version) AS bytes_change
    FROM totals
"""

GROWTH_FORECAST = f"""{REPLAYED_LOG},
    adds AS (
        SELECT {_TABLE_KEY}, (line ->> '$.add.size')::BIGINT AS size,
               epoch_ms((line ->> '$.add.modificationTime')::BIGINT)::DATE - DATE '2024-01-01' AS x
        FROM lines WHERE size > 0 AND x IS NOT NULL),
    days AS (SELECT DISTINCT {_TABLE_KEY}, x, sum(size) OVER (PARTITION BY {_TABLE_KEY} ORDER BY x) AS y FROM adds)
    SELECT {_TABLE_KEY}, count(*) AS points, regr_slope(y, x) AS bytes_per_day,
           regr_intercept(y, x) + 212 * regr_slope(y, x) AS forecast_bytes
    FROM days GROUP BY ALL HAVING points >= 3
"""

RESTORABLE_VERSIONS = f"""{REPLAYED_LOG}
    SELECT {_TABLE_KEY}, version AS commit_version, count(file_path) AS needed_files,
           count(file_path) - count(is_stored) AS missing_files, missing_files = 0 AS restorable
    FROM versions JOIN sound USING ({_TABLE_KEY})
    LEFT JOIN live_at USING ({_TABLE_KEY}, version) LEFT JOIN stored USING ({_FILE_KEY})
    GROUP BY {_TABLE_KEY}, version
"""

COLUMN_CATALOG = f"""{REPLAYED_LOG}
    SELECT {_TABLE_KEY}, position::INT AS ordinal_position, field ->> '$.name' AS column_name,
           {_FIELD_TYPE} AS data_type, (field ->> '$.nullable')::BOOLEAN AS is_nullable,
           coalesce(list_contains(partition_columns, column_name), false) AS is_partition
    FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM last_metadata)
"""

SCHEMA_CHANGES = f"""{REPLAYED_LOG},
    schemas AS (
        SELECT *, row_number() OVER (PARTITION BY {_TABLE_KEY} ORDER BY commit_version) AS step
        FROM (FROM metadata QUALIFY row_number() OVER (PARTITION BY {_TABLE_KEY}, commit_version {_ORDER_BY_LATEST}) = 1)
        WHERE fields IS NOT NULL),
    types AS (
        SELECT {_TABLE_KEY}, step, field ->> '$.name' AS column_name, arg_min({_FIELD_TYPE}, position) AS data_type
        FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM schemas)
        GROUP BY ALL),
    compared AS (
        FROM (SELECT {_TABLE_KEY}, step + 1 AS step, column_name, data_type AS old_type FROM types)
        FULL JOIN (SELECT {_TABLE_KEY}, step, column_name, data_type AS new_type FROM types)
        USING ({_TABLE_KEY}, step, column_name))
    SELECT {_TABLE_KEY}, commit_version, column_name,
           CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END
               AS change_kind,
           old_type, new_type
    FROM compared JOIN schemas USING ({_TABLE_KEY}, step)
    WHERE step > 1 AND old_type IS DISTINCT FROM new_type
"""

LISTED_TABLES = r"""
    SELECT lake_id, split_part(item_path, '/', 2) AS table_name, count(DISTINCT item_path) AS log_files,
           max(try_cast(item_path[-25:-6] AS BIGINT)) AS latest_version,
           regexp_matches(table_name, 'fact|dim') AS contains_keyword,
           regexp_matches(table_name, '^(fact|dim)') AS starts_with_keyword
    FROM lake_listing
    WHERE NOT is_directory AND regexp_full_match(item_path, 'Tables/[^/]+/_delta_log/[0-9]{20}\.json')
      AND try_cast(item_path[-25:-6] AS BIGINT) IS NOT NULL
    GROUP BY lake_id, table_name
"""

FILE_INVENTORY = """
    SELECT DISTINCT lake_id, item_path[7:] AS rel_path, regexp_extract(rel_path, '(?s)^(.*)/', 1) AS folder,
           string_split(rel_path, '/')[-1] AS file_name, size_bytes, modified_at
    FROM lake_listing WHERE NOT is_directory AND starts_with(item_path, 'Files/')
"""

FOLDER_SIZES = """
    WITH items AS (SELECT DISTINCT * FROM lake_listing),
    below AS (
        SELECT *, item_path[:position - 1] AS folder_path
        FROM (SELECT *, unnest(range(2, length(item_path) + 1)) AS position FROM items)
        WHERE item_path[position] = '/'),
    folders AS (SELECT lake_id, folder_path FROM below UNION SELECT lake_id, item_path FROM items WHERE is_directory)
    SELECT lake_id, folder_path, len(string_split(folder_path, '/'))::INT AS depth, count(item_path) AS num_files,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(modified_at) AS last_modified
    FROM folders LEFT JOIN (FROM below WHERE NOT is_directory) USING (lake_id, folder_path)
    GROUP BY lake_id, folder_path
"""

TABLE_SIZES = f"""{REPLAYED_LOG},
    files AS (FROM live FULL JOIN (FROM stored WHERE NOT starts_with(file_path, '_delta_log/')) USING ({_FILE_KEY}))
    SELECT {_TABLE_KEY}, count(is_add) AS live_files,
           CASE WHEN count(is_add) = count(num_records) THEN coalesce(sum(num_records), 0)::BIGINT END AS num_rows,
           {_megabytes_sql("sum(stored_bytes)")} AS total_mb,
           {_megabytes_sql("sum(stored_bytes) FILTER (is_add)")} AS used_mb,
           {_megabytes_sql("sum(stored_bytes) FILTER (is_add IS NULL)")} AS unused_mb
    FROM verdicts LEFT JOIN files USING ({_TABLE_KEY}) GROUP BY {_TABLE_KEY}
"""

DELETABLE_FILES = f"""{REPLAYED_LOG}
    SELECT {_FILE_KEY}, IF(is_add IS NULL, 'untracked', 'removed') AS reason, stored_bytes AS size_bytes
    FROM stored JOIN sound USING ({_TABLE_KEY}) LEFT JOIN last_actions USING ({_FILE_KEY})
    WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
      AND IF(is_add IS NULL, modified_at, epoch_ms((line ->> '$.remove.deletionTimestamp')::BIGINT))
          < TIMESTAMP '2024-06-24'
"""

COMPACTABLE_FOLDERS = f"""{REPLAYED_LOG}
    SELECT {_TABLE_KEY}, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, count(*) AS live_files,
           count(*) FILTER (size_bytes < 134217728) AS small_files,
           (sum(size_bytes) FILTER (size_bytes < 134217728))::BIGINT AS small_bytes,
           greatest((small_bytes + 134217727) // 134217728, 1) AS target_files
    FROM live GROUP BY {_TABLE_KEY}, folder HAVING small_files > target_files
"""

MISSING_STATISTICS = f"""{REPLAYED_LOG}
    SELECT {_FILE_KEY}, column_name, count(*) AS num_records, count(*) - count(value) AS null_count,
           min(value) AS min_value, max(value) AS max_value
    FROM {_unpivot_sql("lake_rows")} ANTI JOIN (FROM actions WHERE stats IS NOT NULL) USING ({_FILE_KEY})
    GROUP BY ALL
"""

FILE_PROBLEMS = f"""{REPLAYED_LOG},
    present AS (FROM live JOIN stored USING ({_FILE_KEY})),
    names(column_name, logged_name) AS (VALUES {", ".join(map(str, RAW_COLUMN_NAMES.items()))}),
    measured AS (
        SELECT {_FILE_KEY}, num_records, count(has_row) AS num_rows, count(has_row) - count(value) AS nulls,
               min(value) AS lowest, max(value) AS highest,
               try(((stats -> 'nullCount') ->> logged_name)::BIGINT) AS logged_nulls,
               try((stats -> 'minValues') ->> logged_name) AS logged_lowest,
               try((stats -> 'maxValues') ->> logged_name) AS logged_highest
        FROM (FROM present, names)
        LEFT JOIN (SELECT *, true AS has_row FROM {_unpivot_sql("lake_rows")}) USING ({_FILE_KEY}, column_name)
        GROUP BY {_FILE_KEY}, num_records, stats, logged_name)
    SELECT {_FILE_KEY}, 'missing' AS problem FROM live ANTI JOIN stored USING ({_FILE_KEY})
    UNION SELECT {_FILE_KEY}, 'size' FROM present WHERE size_bytes <> stored_bytes
    UNION SELECT {_FILE_KEY}, 'row_count' FROM measured WHERE num_records <> num_rows
    UNION SELECT {_FILE_KEY}, 'null_count' FROM measured WHERE logged_nulls <> nulls
    UNION SELECT {_FILE_KEY}, 'bounds' FROM measured WHERE lowest < logged_lowest OR highest > logged_highest
"""

IMPORT_REPORT = f"""{REPLAYED_LOG},
    lost AS (SELECT DISTINCT {_TABLE_KEY}, true AS has_loss FROM live ANTI JOIN stored USING ({_FILE_KEY})),
    counted AS (SELECT {_TABLE_KEY}, count(*) AS live_rows FROM lake_rows JOIN live USING ({_FILE_KEY}) GROUP BY ALL)
    SELECT {_TABLE_KEY}, 'local_' || table_name AS target_name, last_version AS source_version,
           CASE WHEN NOT readable THEN 'refused' WHEN has_loss THEN 'incomplete' ELSE 'copied' END AS status,
           CASE WHEN status = 'copied' THEN coalesce(live_rows, 0) END AS num_rows,
           CASE WHEN status = 'copied' THEN coalesce(array_to_string(partition_columns, ','), '') END
               AS partition_columns
    FROM verdicts LEFT JOIN lost USING ({_TABLE_KEY}) LEFT JOIN counted USING ({_TABLE_KEY})
    LEFT JOIN last_metadata USING ({_TABLE_KEY})
"""

_PARTITION_VALUES = ", ".join(
    f"""IF(list_contains(last_metadata.partition_columns, '{name}'),
           try_cast(nullif(line ->> '$.add.partitionValues.{name}', '') AS {data_type}), NULL) AS {name.lower()}"""
    for name, data_type in [("Year", "INT"), ("Month", "TINYINT"), ("Desk", "VARCHAR")]
)
IMPORTED_ROWS = f"""{REPLAYED_LOG},
    whole AS (FROM sound ANTI JOIN (FROM live ANTI JOIN stored USING ({_FILE_KEY})) USING ({_TABLE_KEY}))
    SELECT lake_id, 'local_' || table_name AS target_name,
           coalesce(array_to_string(last_metadata.partition_columns, ','), '') AS partition_columns,
           {_PARTITION_VALUES}, {DEAL_TEXT_COLUMNS}
    FROM lake_rows JOIN live USING ({_FILE_KEY}) JOIN whole USING ({_TABLE_KEY}) LEFT JOIN last_metadata USING ({_TABLE_KEY})
"""
