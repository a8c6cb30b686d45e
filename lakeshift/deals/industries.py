"""Per-industry funding aggregates, materialized with SQL from a lake's ``deals`` table."""

from collections.abc import Sequence

from lakeshift.functions.numbers import DOLLARS_PATTERN
from lakeshift.lake.lakehouse import TableFolder
from lakeshift.lake.sql import write_query_result
from lakeshift.lake.table import LakeTable

INDUSTRY_TOTALS = f"""
    SELECT industry, count(*) AS deal_rows, count(DISTINCT company) AS companies,
           sum(CASE WHEN amount RLIKE r'{DOLLARS_PATTERN}'
                    THEN CAST(translate(amount, '$,', '') AS DECIMAL(28, 0)) END) AS total_amount
    FROM deals
    GROUP BY industry
"""


def write_industry_totals(lake: TableFolder) -> LakeTable:
    """Overwrite ``industry_totals`` with the totals for the current version of ``deals``."""
    write_query_result(lake, "industry_totals", INDUSTRY_TOTALS, {"deals": "deals"})
    return lake.table("industry_totals")


def write_industry_history(lake: TableFolder, versions: Sequence[int]) -> LakeTable:
    """Overwrite ``industry_history`` with the totals for each given version of ``deals``."""
    for index, version in enumerate(versions):
        query = f"SELECT {version}L AS commit_version, * FROM ({INDUSTRY_TOTALS})"
        mode = "append" if index else "overwrite"
        write_query_result(
            lake, "industry_history", query, {"deals": ("deals", version)}, mode
        )
    return lake.table("industry_history")
