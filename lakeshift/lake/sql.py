"""Run user-supplied Spark SQL over lake tables and write the result."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeshift.functions.names import quote_identifier
from lakeshift.lake.lakehouse import TableFolder
from lakeshift.lake.ledger import Commit

# A table name or a (name, version) pair.
TableRef = str | tuple[str, int]


def query_dataframes(
    spark: SparkSession, query: str, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a single ``SELECT`` that references each DataFrame by its key in ``inputs``.

    The names are scoped to the query, so concurrent jobs and existing session views are unaffected.
    """
    views = {f"input_{index}": df for index, df in enumerate(inputs.values())}
    ctes = [
        f"{_escape_braces(quote_identifier(name))} AS (SELECT * FROM {{{view}}})"
        for name, view in zip(inputs, views)
    ]
    if not ctes:
        return spark.sql(query)
    return spark.sql(
        f"WITH {', '.join(ctes)} (\n{_escape_braces(query.strip().rstrip(';'))}\n)",
        **views,
    )


def query_tables(
    lake: TableFolder, query: str, tables: Mapping[str, TableRef]
) -> DataFrame:
    """Run a query over lake tables keyed by alias, e.g. ``{"now": "deals", "before": ("deals", 0)}``."""
    table_refs = {
        alias: (ref, None) if isinstance(ref, str) else ref
        for alias, ref in tables.items()
    }
    inputs = {
        alias: lake.source(name).read(version)
        for alias, (name, version) in table_refs.items()
    }
    return query_dataframes(lake.spark, query, inputs)


def write_query_result(
    lake: TableFolder,
    target: str,
    query: str,
    tables: Mapping[str, TableRef],
    mode: str = "overwrite",
) -> Commit:
    """Create, append to or overwrite a table with a query result. The query may also read the target table."""
    return lake.table(target).write(query_tables(lake, query, tables), mode)


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
