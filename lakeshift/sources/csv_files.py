"""CSV input and output: a strict line-by-line reader for raw input files, and a lossless export."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from lakeshift import storage
from lakeshift.operators.columns import (
    with_columns_evaluated_once,
    convert_from_text,
    convert_to_text,
)
from lakeshift.sources.file_tree import list_files_at_path
from lakeshift.sources.text_lines import with_lines

LINES_SCHEMA = "source_file string, raw_line string"

# Matches one field: either quoted, with embedded quotes doubled, or unquoted up to the next comma.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?:[^",][^,]*+)?+'
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Artifacts that Spark writers leave next to their output: checksums and temporary files from unfinished jobs.
_CHECKSUM_FILE_PATTERN = r"/\.[^/]+\.crc\z"
_TEMPORARY_FILE_PATTERN = r"(\A|/)_temporary/"

_LOSSLESS_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def list_input_files(spark: SparkSession, path: str) -> DataFrame:
    """List a single file, or all files in a folder regardless of name, excluding checksum files."""
    return list_files_at_path(spark, path).filter(
        ~F.col("source").rlike(_CHECKSUM_FILE_PATTERN)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or folder. Files under ``_temporary`` are skipped and get a placeholder row."""
    files = list_input_files(spark, path)
    is_temporary = F.col("rel_path").rlike(_TEMPORARY_FILE_PATTERN).eqNullSafe(True)
    return read_file_lines(files.filter(~is_temporary)).unionByName(
        skipped_file_placeholders(files.filter(is_temporary))
    )


def read_file_lines(files: DataFrame) -> DataFrame:
    """Return the ``source_file`` and ``raw_line`` of every line in the files. Large files are split."""
    lines = with_lines(files.select("source", "size_bytes"))
    return lines.select(
        F.col("source").alias("source_file"), F.col("line").alias("raw_line")
    )


def skipped_file_placeholders(files: DataFrame) -> DataFrame:
    """Return one row with a null ``raw_line`` per skipped file, so the file appears among the rejected lines."""
    return files.select(
        F.col("source").alias("source_file"),
        F.lit(None).cast("string").alias("raw_line"),
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line, adding the schema's columns and a ``problem`` column that is null for valid lines.

    Blank lines and headers are dropped wherever they occur. Values are not trimmed, and empty fields become null.
    Spark's CSV reader is too lenient for this: it tolerates unclosed quotes and padded numbers.
    """
    line = F.col("raw_line")
    header = ",".join(schema.names)
    records = lines.filter(
        line.isNull() | (F.trim(line) != "") & ~line.isin(header, "\ufeff" + header)
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    tokenized = with_columns_evaluated_once(
        records, {"_fields": F.when(line.rlike(_VALID_QUOTING_PATTERN), fields)}
    )

    error = F.when(line.isNull(), "file skipped").when(
        F.col("_fields").isNull(), "bad quoting"
    )
    error = error.when(F.size("_fields") != len(schema), "wrong number of fields")
    typed_columns = []
    for index, field in enumerate(schema):
        text = F.nullif(_unquote_field(F.get("_fields", index)), F.lit(""))
        typed_columns.append(_cast_field(text, field).alias(field.name))
        if not isinstance(field.dataType, StringType):
            error = error.when(
                text.isNotNull() & _cast_field(text, field).isNull(),
                f"bad {field.name}",
            )
    return tokenized.select(*lines.columns, *typed_columns, error.alias("problem"))


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with headers to a new folder. Empty strings become ``""`` and nulls become empty fields.

    A single-column table gets a second, unnamed empty column. Otherwise its nulls would be written as blank
    lines, which readers skip.
    """
    string_df = convert_to_text(rows)
    if len(string_df.columns) == 1:
        string_df = string_df.withColumn("", F.lit(None).cast("string"))
    string_df.write.options(**_LOSSLESS_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, restoring the original values exactly."""
    names = schema.names if len(schema) > 1 else [*schema.names, ""]
    string_schema = StructType([StructField(name, StringType()) for name in names])
    # The parser fills unquoted empty fields with the null marker. A unique sentinel that cannot match real data
    # distinguishes them from quoted empty strings.
    reader = spark.read.options(
        **_LOSSLESS_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return convert_from_text(
        reader.csv(storage.escape_glob(path), string_schema), schema
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _cast_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        text = F.when(text.rlike(_INTEGER_PATTERN), text)
    return text.try_cast(field.dataType)
