"""Schema of a raw funding deal: an ID and six unparsed string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.dates import extract_date_parts, parse_short_date
from lakeshift.operators.columns import with_columns_evaluated_once

# Maps each string column to its name in the raw files and their commit logs.
RAW_COLUMN_NAMES = {
    "company": "Company",
    "amount": "Amount",
    "lead_investors": "Lead investors",
    "valuation": "Valuation",
    "industry": "Industry",
    "date_reported": "Date reported",
}
DEAL_COLUMNS = list(RAW_COLUMN_NAMES)
DEAL_KEY = ["deal_id"]

# Changes to a deal are ordered by change time, with ties broken by arrival order.
CHANGE_ORDER = ["changed_at", "update_id"]


def select_deal_rows(updates_df: DataFrame) -> DataFrame:
    """Select the deal key and data columns from the updates."""
    return updates_df.select(*DEAL_KEY, *DEAL_COLUMNS)


def select_deal_changes(updates_df: DataFrame) -> DataFrame:
    """Select the deal key, data columns and change-tracking columns from the updates."""
    return updates_df.select(*DEAL_KEY, *DEAL_COLUMNS, "update_id", "changed_at")


def with_change_columns(deals_df: DataFrame) -> DataFrame:
    """Add null change-tracking columns so that out-of-order changes can be applied later."""
    return deals_df.withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def with_date_parts(deals_df: DataFrame, *parts: str) -> DataFrame:
    """Add the requested ``day``, ``month`` or ``year`` columns from ``date_reported``; null for invalid dates."""
    parsed_df = with_columns_evaluated_once(
        deals_df, {"_reported": parse_short_date(F.col("date_reported"))}
    )
    part_exprs = extract_date_parts(F.col("_reported"))
    return parsed_df.withColumns({part: part_exprs[part] for part in parts}).drop(
        "_reported"
    )
