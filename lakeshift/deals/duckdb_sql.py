"""What the jobs in ``queries.py`` return, stated independently in DuckDB's SQL. The tests compare the two."""

from lakeshift.operators.duckdb_sql import strip_whitespace_sql

DEAL_TEXT_COLUMNS = (
    "company, amount, lead_investors, valuation, industry, date_reported"
)
DEAL_ROW_COLUMNS = f"deal_id, {DEAL_TEXT_COLUMNS}"
LATEST_FIRST_ORDER = "changed_at DESC NULLS LAST, update_id DESC"
_DOLLARS_PATTERN = r"\$[0-9]{1,3}(,[0-9]{3}){0,4}"


def _parse_dollars_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DOLLARS_PATTERN}') THEN translate({text}, '$,', '')::BIGINT END"


def _parse_date_sql(text: str) -> str:
    month, day, year = (
        f"split_part({text}, '/', {position})" for position in (1, 2, 3)
    )
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
                    THEN try_cast(concat('20', {year}, '-', {month}, '-', {day}) AS DATE) END"""


def _latest_change_sql(key: str) -> str:
    return f"SELECT * FROM deal_updates QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {LATEST_FIRST_ORDER}) = 1"


def _industry_totals_sql(deals: str) -> str:
    return f"""
        SELECT industry, count(*) AS deal_rows, count(DISTINCT company) AS companies,
               sum({_parse_dollars_sql("amount")})::DECIMAL(38, 0) AS total_amount
        FROM ({deals}) GROUP BY industry"""


ALL_DEALS = "SELECT * FROM funding_deals"

LATEST_CHANGE_PER_DEAL = _latest_change_sql("deal_id")

DEDUPLICATED_DEALS = """
    SELECT *, count(*) OVER same_deal AS copies
    FROM funding_deals
    WINDOW same_deal AS (PARTITION BY company, date_reported, amount)
    QUALIFY row_number() OVER (
        same_deal ORDER BY deal_id, lead_investors NULLS FIRST, valuation NULLS FIRST, industry NULLS FIRST) = 1
"""

DEALS_WITH_DATE_PARTS = f"""
    SELECT {DEAL_ROW_COLUMNS}, day(reported)::TINYINT AS day, month(reported)::TINYINT AS month, year(reported)::INT AS year
    FROM (SELECT *, {_parse_date_sql("date_reported")} AS reported FROM funding_deals)
"""

TYPED_DEALS = f"""
    WITH stripped AS (
        SELECT deal_id, company, {strip_whitespace_sql("amount")} AS amount, {strip_whitespace_sql("valuation")} AS valuation,
               {strip_whitespace_sql("date_reported")} AS date_reported
        FROM funding_deals),
    typed AS (
        SELECT *, {_parse_dollars_sql("amount")} AS amount_usd, {_parse_dollars_sql("valuation")} AS valuation_usd,
               {_parse_date_sql("date_reported")} AS reported_on
        FROM stripped)
    SELECT deal_id, company, amount_usd, valuation_usd, reported_on,
           nullif(concat_ws(',',
               CASE WHEN amount_usd IS NULL AND amount NOT IN ('', 'n/a', 'na') THEN 'amount' END,
               CASE WHEN valuation_usd IS NULL AND valuation NOT IN ('', 'n/a', 'na') THEN 'valuation' END,
               CASE WHEN reported_on IS NULL AND date_reported NOT IN ('', 'n/a', 'na') THEN 'date_reported' END
           ), '') AS bad_columns,
           IF(bad_columns IS NULL, 'loaded', 'rejected') AS status
    FROM typed
"""

DEALS_UPSERTED_BY_ID = f"""
    SELECT {DEAL_ROW_COLUMNS} FROM ({LATEST_CHANGE_PER_DEAL})
    UNION ALL SELECT * FROM funding_deals ANTI JOIN deal_updates USING (deal_id)
"""

DEALS_UPSERTED_BY_COMPANY_AND_DATE = f"""
    SELECT {DEAL_ROW_COLUMNS} FROM ({_latest_change_sql("company, date_reported")})
    UNION ALL
    SELECT * FROM funding_deals d ANTI JOIN deal_updates u
      ON d.company IS NOT DISTINCT FROM u.company AND d.date_reported IS NOT DISTINCT FROM u.date_reported
"""

DEALS_UPSERTED_WITH_MONTH = f"SELECT *, month({_parse_date_sql('date_reported')})::TINYINT AS month FROM ({DEALS_UPSERTED_BY_ID})"

INDUSTRY_TOTALS = _industry_totals_sql(ALL_DEALS)

INDUSTRIES_BY_VERSION = f"""
    SELECT 0::BIGINT AS commit_version, * FROM ({INDUSTRY_TOTALS})
    UNION ALL SELECT 1, * FROM ({_industry_totals_sql(DEALS_UPSERTED_BY_ID)})
"""

# With exact distinct counts, which the job only estimates.
PROFILE_PER_BATCH = f"""
    SELECT upto.batch_no, column_name, count(*) AS num_rows, count(*) - count(value) AS null_count,
           min(value) AS min_value, max(value) AS max_value, count(DISTINCT value) AS approx_unique
    FROM (SELECT DISTINCT batch_no FROM deal_updates) upto
    JOIN (FROM deal_updates UNPIVOT INCLUDE NULLS (value FOR column_name IN ({DEAL_TEXT_COLUMNS}))) cells
      ON cells.batch_no <= upto.batch_no
    GROUP BY ALL
"""
