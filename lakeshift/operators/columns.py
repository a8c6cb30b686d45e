"""Table-wide transformations of column names and values. Each is a single projection with no shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshift.errors import SchemaMismatchError
from lakeshift.functions.names import clean_names, column
from lakeshift.functions.text import as_text, from_text, strip


def clean_column_names(df: DataFrame, case: str = "lower") -> DataFrame:
    """Rename all columns to sanitized, unique names in ``lower``, ``upper`` or ``proper`` case."""
    return df.toDF(*clean_names(df.columns, case))


def convert_to_text(df: DataFrame) -> DataFrame:
    """Losslessly convert every column to a string, preserving nulls."""
    return df.select(
        [as_text(column(f.name), f.dataType).alias(f.name) for f in df.schema]
    )


def convert_from_text(df: DataFrame, schema: StructType) -> DataFrame:
    """Reverse ``convert_to_text``. Non-string columns are cast directly to the target type."""

    def convert_field(field: StructField) -> Column:
        if isinstance(df.schema[field.name].dataType, StringType):
            return from_text(column(field.name), field.dataType)
        return column(field.name).cast(field.dataType)

    return df.select([convert_field(field).alias(field.name) for field in schema])


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing Unicode whitespace in every string column. Other columns are unchanged."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: strip(column(name)) for name in string_cols})


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive new columns so that downstream filters and projections do not recompute them.

    The optimizer inlines a plain expression into every filter that references it, but not a generator's output.
    """
    return df.select(
        "*",
        F.inline_outer(
            F.array(F.struct([expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match the schema. Raise ``SchemaMismatchError`` on missing, extra or mistyped columns."""
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    errors = [
        f"missing column {name!r}"
        for name in expected_types
        if name not in actual_types
    ]
    errors += [
        f"unexpected column {name!r}"
        for name in actual_types
        if name not in expected_types
    ]
    errors += [
        f"column {name!r} is {actual_types[name]}, not {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name, data_type) != data_type
    ]
    if errors:
        raise SchemaMismatchError("The rows do not fit the table: " + "; ".join(errors))
    return df.select([column(name) for name in expected_types])
