"""Jobs that read the ``funding_deals`` and ``deal_updates`` datasets from a data directory.

Each job that writes creates its own lake in the cluster's shared folder and returns the results read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.deals.industries import write_industry_history
from lakeshift.deals.model import (
    CHANGE_ORDER,
    DEAL_COLUMNS,
    DEAL_KEY,
    select_deal_changes,
    with_date_parts,
)
from lakeshift.functions.dates import parse_short_date
from lakeshift.functions.numbers import parse_dollars
from lakeshift.lake.lakehouse import Lake
from lakeshift.lake.layout import compute_file_statistics, compute_version_statistics
from lakeshift.lake.sql import write_query_result
from lakeshift.lake.table import LakeTable
from lakeshift.operators.dedupe import first_per_key, struct_of
from lakeshift.operators.joins import union_all
from lakeshift.operators.profile import describe, summarize
from lakeshift.plans.checked_load import Conversion, validate_types
from lakeshift.plans.copy_tables import export_tables
from lakeshift.plans.deliveries import append_and_profile
from lakeshift.plans.per_table import raise_on_failure
from lakeshift.sources.csv_files import read_csv
from lakeshift.sources.parquet import read_dataset

CONVERSIONS = {
    "amount": Conversion("amount_usd", parse_dollars),
    "valuation": Conversion("valuation_usd", parse_dollars),
    "date_reported": Conversion("reported_on", parse_short_date),
}
# Strings that represent missing values in the raw files.
NULL_MARKERS = ["", "n/a", "na"]


def deduplicated_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deals by company, reported date and amount, counting occurrences in ``copies``."""
    deals_df = read_dataset(spark, data_dir, "funding_deals")
    order_by = ["deal_id", "lead_investors", "valuation", "industry"]
    return first_per_key(deals_df, ["company", "date_reported", "amount"], order_by)


def deals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts to the deals, write them partitioned by month, and read them back."""
    return _create_monthly_table(spark, data_dir, "day", "month", "year").read()


def monthly_file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file row counts, null counts and min/max values for the deals partitioned by month."""
    return compute_file_statistics(_create_monthly_table(spark, data_dir, "month"))


def typed_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dollar amounts and dates, and return loaded and quarantined deals with their status and invalid columns."""
    lake = _create_lake(spark)
    table = lake.table("typed_deals")
    quarantine = lake.table("typed_deals_quarantine")
    validate_types(
        read_dataset(spark, data_dir, "funding_deals"), CONVERSIONS, NULL_MARKERS
    ).store(table, quarantine)
    loaded_df = table.read().withColumn("status", F.lit("loaded"))
    rejected_df = quarantine.read().withColumn("status", F.lit("rejected"))
    typed_columns = [conversion.name for conversion in CONVERSIONS.values()]
    return union_all([loaded_df, rejected_df]).select(
        "deal_id", "company", *typed_columns, "bad_columns", "status"
    )


def profile_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the updates in batches, updating the profile of their string columns after each batch."""
    lake = _create_lake(spark)
    updates_df = read_dataset(spark, data_dir, "deal_updates")
    return append_and_profile(
        lake.table("updates"),
        lake.table("updates_profile"),
        updates_df,
        "batch_no",
        DEAL_COLUMNS,
    )


def deals_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deals to CSV and read them back. The round trip must be lossless."""
    lake = _create_lake_with_deals(spark, data_dir)
    destination = workspace.allocate_output_folder(spark, "export")
    raise_on_failure(export_tables(lake, destination, file_format="csv"))
    return read_csv(spark, f"{destination}/deals", lake.table("deals").read().schema)


def explore_and_append(
    spark: SparkSession, data_dir: str, working_rows: int = 20, commits: int = 5
) -> DataFrame:
    """Simulate an analyst session: profile the deals, derive a working table, append it, and return the history.

    The profile and column list are saved to the lake as ``deals_profile`` and ``deals_columns``.
    """
    lake = _create_lake_with_deals(spark, data_dir)
    deals_table = lake.table("deals")
    lake.table("deals_profile").overwrite(summarize(deals_table.read()))
    lake.table("deals_columns").overwrite(describe(deals_table.read()))
    write_query_result(
        lake, "working", f"SELECT * FROM deals LIMIT {working_rows}", {"deals": "deals"}
    )
    deals_table.append(lake.table("working").read())

    distinct_count = F.count_distinct(struct_of(deals_table.read().columns)).alias(
        "distinct_rows"
    )
    stats_df = compute_version_statistics(deals_table, [distinct_count], commits)
    history_df = deals_table.history(commits).join(
        stats_df.withColumnRenamed("num_rows", "total_rows"), "commit_version"
    )
    return history_df.select(
        "commit_version",
        "write_mode",
        "committed_at",
        "added_rows",
        "total_rows",
        "distinct_rows",
    )


def _create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, workspace.allocate_output_folder(spark, "lake"))


def _create_lake_with_deals(spark: SparkSession, data_dir: str) -> Lake:
    lake = _create_lake(spark)
    lake.table("deals").create(read_dataset(spark, data_dir, "funding_deals"))
    return lake


def _create_monthly_table(
    spark: SparkSession, data_dir: str, *date_parts: str
) -> LakeTable:
    table = _create_lake(spark).table("deals")
    table.create(
        with_date_parts(read_dataset(spark, data_dir, "funding_deals"), *date_parts),
        ["month"],
    )
    return table


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_deal_changes(read_dataset(spark, data_dir, "deal_updates"))
