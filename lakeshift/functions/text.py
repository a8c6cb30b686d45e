"""Column expressions for strings."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's default ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def as_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string losslessly: Base64 for binary, JSON for nested types, and a cast otherwise."""
    if isinstance(data_type, BinaryType):
        return F.replace(F.base64(value), F.lit("\r\n"))
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.to_json(value, _LOSSLESS_JSON_OPTIONS)
    return value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Deserialize a string produced by ``as_text``, returning null for invalid input."""
    if isinstance(data_type, BinaryType):
        return F.try_to_binary(text, F.lit("base64"))
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.from_json(text, data_type, _LOSSLESS_JSON_OPTIONS)
    return text.try_cast(data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether ``text`` contains any keyword, using literal, case-sensitive matching."""
    return any_of(text.contains(keyword) for keyword in keywords)


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether ``text`` starts with any of the prefixes, using literal, case-sensitive matching."""
    return any_of(text.startswith(prefix) for prefix in prefixes)
