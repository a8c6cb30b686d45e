"""Shared helpers for reading document columns and joining operator results back to the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null IDs never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Replace ``doc_id`` with a row key that sorts the same way but distinguishes texts with null or duplicate IDs."""
    return docs.withColumn("doc_id", _row_key())


def join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join ``keys`` to ``docs``, replacing the row key in ``doc_id`` with the full document as the struct ``row``.

    ``docs`` is deduplicated by ID and text. Texts are shuffled once, regardless of the input sizes.
    """
    # Serialize the join key: joining on structs whose fields differ in nullability would shuffle the documents twice.
    rows = docs.select(
        _serialize_row_key(_row_key()).alias("doc_id"), F.struct("*").alias("row")
    ).dropDuplicates(["doc_id"])
    return rows.join(
        keys.withColumn("doc_id", _serialize_row_key(F.col("doc_id"))).hint("merge"),
        "doc_id",
    ).drop("doc_id")


def _row_key() -> Column:
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def _serialize_row_key(row_key: Column) -> Column:
    return F.concat_ws(" ", row_key["text_hash"], row_key["id"].cast("string"))
