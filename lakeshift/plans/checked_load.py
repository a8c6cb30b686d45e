"""Validate raw input, load valid records into a typed table, and write the rest to a quarantine table."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift import workspace
from lakeshift.functions.names import column
from lakeshift.functions.text import strip
from lakeshift.lake.table import LakeTable
from lakeshift.operators.columns import with_columns_evaluated_once
from lakeshift.operators.joins import union_all
from lakeshift.sources.csv_files import parse_lines, read_lines

_IS_VALID = "_is_sound"


class ValidationResult(NamedTuple):
    """Validated rows, split into ``loaded`` and ``rejected``, and the columns specific to each output."""

    rows: DataFrame
    is_sound: Column
    only_loaded: Sequence[str]
    only_rejected: Sequence[str]

    @property
    def loaded(self) -> DataFrame:
        return self.rows.filter(self.is_sound).drop(_IS_VALID, *self.only_rejected)

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(~self.is_sound).drop(_IS_VALID, *self.only_loaded)

    @contextmanager
    def parsed_once(self) -> Iterator[Self]:
        """Materialize the rows in the shared folder until the context exits. Raw text is nulled for valid rows."""
        masked_columns = {
            name: F.when(~self.is_sound, column(name)) for name in self.only_rejected
        }
        with workspace.staging_folder(
            workspace.shared_root(self.rows.sparkSession)
        ) as staging:
            staged = workspace.materialize(
                self.rows.withColumns({_IS_VALID: self.is_sound, **masked_columns}),
                staging,
            )
            yield self._replace(rows=staged, is_sound=F.col(_IS_VALID))

    def store(self, table: LakeTable, quarantine: LakeTable) -> None:
        """Overwrite both tables, quarantine first, so a load is never visible without its rejected rows."""
        with self.parsed_once() as result:
            quarantine.overwrite(result.rejected)
            table.overwrite(result.loaded)


class Conversion(NamedTuple):
    """A conversion from a string column to the typed column ``name``. ``parse`` returns null for invalid input."""

    name: str
    parse: Callable[[Column], Column]


def validate_csv(lines: DataFrame, schema: StructType) -> ValidationResult:
    """Parse valid lines into typed rows and keep invalid ones raw with their ``problem``. Both keep ``source_file``."""
    return ValidationResult(
        parse_lines(lines, schema),
        F.col("problem").isNull(),
        schema.names,
        ["raw_line", "problem"],
    )


def ingest_csv(
    source: str, schema: StructType, table: LakeTable, quarantine: LakeTable
) -> None:
    """Overwrite a table with the records from a CSV file, or from all files in a folder."""
    validate_csv(read_lines(table.spark, source), schema).store(table, quarantine)


def count_lines_per_file(
    table: LakeTable, quarantine: LakeTable, *sum_columns: str
) -> DataFrame:
    """Count loaded and rejected lines per file, with a ``total_<name>`` control total for each of ``sum_columns``."""
    return (
        union_all([table.read(), quarantine.read()])
        .groupBy("source_file")
        .agg(
            F.count_if(F.col("problem").isNull()).alias("loaded_lines"),
            F.count("problem").alias("rejected_lines"),
            *[
                F.zeroifnull(F.sum(column(name))).alias(f"total_{name}")
                for name in sum_columns
            ],
        )
    )


def validate_types(
    df: DataFrame, conversions: Mapping[str, Conversion], null_values: Sequence[str]
) -> ValidationResult:
    """Convert string columns, trimming surrounding whitespace and treating ``null_values`` as null.

    A row is rejected if any value is neither missing nor valid. Rejected rows keep their original strings and
    any successfully converted values, and list the invalid columns in ``bad_columns``.
    """
    stripped = {
        f"_stripped_{index}": strip(column(source))
        for index, source in enumerate(conversions)
    }
    typed_columns, failures = {}, []
    for text, (source, conversion) in zip(map(F.col, stripped), conversions.items()):
        typed_columns[conversion.name] = conversion.parse(text)
        failures.append(
            F.when(
                ~text.isin(list(null_values)) & column(conversion.name).isNull(), source
            )
        )
    converted = with_columns_evaluated_once(
        with_columns_evaluated_once(df, stripped), typed_columns
    )
    validated = converted.withColumn("bad_columns", F.concat_ws(",", *failures)).drop(
        *stripped
    )
    return ValidationResult(
        validated, F.col("bad_columns") == "", [], ["bad_columns", *conversions]
    )
