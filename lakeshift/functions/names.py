"""Helpers for quoting and normalizing column names."""

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_CASES = {
    "lower": str.lower,
    "upper": str.upper,
    "proper": lambda name: "_".join(word.capitalize() for word in name.split("_")),
}


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def clean_name(name: str) -> str:
    """Normalize a name to ASCII snake_case: ``Café (€)`` becomes ``cafe``."""
    if not name.isascii():
        decomposed = unicodedata.normalize("NFKD", name)
        name = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
    normalized = "_".join(re.findall("[A-Za-z0-9]+", name)).lower() or "column"
    return "_" + normalized if normalized[0].isdigit() else normalized


class UniqueNameAllocator:
    """Allocates unique names, giving duplicates the first available suffix (``_2``, ``_3`` and so on)."""

    def __init__(self) -> None:
        self._last_suffix: dict[str, int] = {}

    def claim(self, name: str) -> str:
        candidate = name
        while candidate in self._last_suffix:
            self._last_suffix[name] += 1
            candidate = f"{name}_{self._last_suffix[name]}"
        self._last_suffix[candidate] = 1
        return candidate


def validate_name_case(case: str) -> None:
    if case not in NAME_CASES:
        raise ValueError(
            f"Name case must be one of {', '.join(NAME_CASES)}, not {case!r}"
        )


def clean_names(names: Iterable[str], case: str = "lower") -> list[str]:
    """Return normalized, unique column names for a table in ``lower``, ``upper`` or ``proper`` case."""
    validate_name_case(case)
    allocator = UniqueNameAllocator()
    return [NAME_CASES[case](allocator.claim(clean_name(name))) for name in names]


def proper_case(name: Column) -> Column:
    """Uppercase the first character of each ``_``-separated word."""
    words = F.split(name, "_")
    return F.array_join(
        F.transform(words, lambda word: F.overlay(word, F.upper(word.substr(1, 1)), 1)),
        "_",
    )
