"""Independent DuckDB reference queries for the jobs in ``queries.py``. The tests compare their results."""

_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]+"

_LINEITEM_TYPES = {
    "l_orderkey": "bigint",
    "l_partkey": "bigint",
    "l_suppkey": "bigint",
    "l_linenumber": "int",
    "l_quantity": "double",
    "l_extendedprice": "double",
    "l_discount": "double",
    "l_tax": "double",
    "l_returnflag": "string",
    "l_linestatus": "string",
    "l_shipdate": "timestamp_ntz",
}


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g')"


def _exact_summary_sql(name: str, data_type: str) -> str:
    value_expr = (
        f"IF(isfinite({name}), {name}, NULL)" if data_type == "double" else name
    )
    text_expr = {
        "string": name,
        "timestamp_ntz": f"strftime({name}, '%Y-%m-%d %H:%M:%S.%f')",
    }.get(data_type)
    return f"""
        SELECT '{name}' AS column_name, '{data_type}' AS column_type, count(*) AS num_rows,
               (((count(*) - count(raw)) * 20000 + count(*)) // nullif(2 * count(*), 0) * 0.01)::DECIMAL(5, 2)
                   AS null_percentage,
               count(DISTINCT value) AS distinct_values, min(text) AS min_text, max(text) AS max_text,
               min(number) AS min_number, max(number) AS max_number, avg(number) AS mean,
               stddev_samp(number) AS std, quantile_cont(number, 0.25) AS q25,
               quantile_cont(number, 0.5) AS q50, quantile_cont(number, 0.75) AS q75
        FROM (SELECT {name} AS raw, {value_expr} AS value, {text_expr or "NULL"}::VARCHAR AS text,
                     {"NULL" if text_expr else value_expr}::DOUBLE AS number
              FROM lineitem)"""


TRIMMED_UPDATES = f"""
    SELECT update_id, batch_no, changed_at, deal_id,
           {strip_whitespace_sql("COLUMNS(* EXCLUDE (update_id, batch_no, changed_at, deal_id))")}
    FROM deal_updates
"""

EXACT_LINEITEM_SUMMARY = " UNION ALL ".join(
    _exact_summary_sql(*field) for field in _LINEITEM_TYPES.items()
)
