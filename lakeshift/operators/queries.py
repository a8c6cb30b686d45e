"""Queries that apply the generic operators to the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import profile
from lakeshift.operators.columns import convert_to_text, trim_strings
from lakeshift.operators.joins import union_all
from lakeshift.sources.parquet import read_dataset

_NUMERIC_METRICS = ["min_number", "max_number", "mean", "std", *profile.QUARTILES]


def table_as_text(
    spark: SparkSession, data_dir: str, table_name: str = "events"
) -> DataFrame:
    """Read a typed table and losslessly convert every column to a string."""
    return convert_to_text(read_dataset(spark, data_dir, table_name))


def trimmed_table(
    spark: SparkSession, data_dir: str, table_name: str = "deal_updates"
) -> DataFrame:
    """Read a table and trim leading and trailing whitespace in its string columns."""
    return trim_strings(read_dataset(spark, data_dir, table_name))


def exact_summary(
    spark: SparkSession, data_dir: str, table_name: str = "lineitem"
) -> DataFrame:
    """Compute an exact profile of every column in a table."""
    return profile.summarize_exact(read_dataset(spark, data_dir, table_name)).drop(
        "null_count"
    )


def approximate_summaries(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = ("orders", "lineitem", "events", "funding_deals"),
) -> DataFrame:
    """Compute approximate profiles of several tables, scanning each once."""
    return union_all(
        profile.summarize(read_dataset(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("table_name"),
            *("column_name", "num_rows", "null_count"),
            F.col("distinct_values").alias("approx_unique"),
            *_NUMERIC_METRICS,
        )
        for table_name in table_names
    )
