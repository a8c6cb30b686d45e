"""Infer each host's page template from equivalence classes of tokens.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens generated by the same
template fragment occur equally often on every page, so they share an *occurrence vector*. Frequent tokens with
the same vector form a class. Valid classes, which are consistently ordered and properly nested, make up the
template; everything between their tokens is data.

Vectors are never materialized. Spark sums a hash of each (page, count) pair instead, which allows map-side partial
aggregation, so even a host with a third of all pages causes no skew.

A host may have many layouts. An element that recurs, but is too rare for the host's template, is a *marker*: pages
containing it form a sub-layout with its own template, inferred recursively until no markers remain.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.llm import arrays
from lakeshift.llm.html_tokens import Element, Text, tokenize
from lakeshift.operators.joins import union_all
from lakeshift.operators.lookup import Lookup

MIN_PAGES = 3
MIN_SHARE = 0.1

_ROOT = 0
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)"
_TOKEN_OCCURRENCE_FIELDS = (
    "token",
    "slot",
    "position",
    "count",
    "length",
    "link_chars",
)
_TEXT_TOTALS = ("chars", "distinct_chars", "link_chars")
_MARKER_COLUMNS = ("marker_pages", "marker")


class TemplateToken(NamedTuple):
    """A template token. For elements, includes text statistics aggregated over all of the layout's pages."""

    class_no: int
    rank: int
    class_size: int
    pages: int
    repeats: bool
    chars: int
    distinct_chars: int
    link_chars: int


class Template:
    """The equivalence classes of one layout, indexed for matching against its pages."""

    def __init__(self, classes_json: str | None) -> None:
        self._roles = {
            token["token"]: TemplateToken(
                class_no,
                rank,
                len(token_class["tokens"]),
                token_class["pages"],
                token_class["occurrences"] > token_class["pages"],
                *(token.get(total, 0) for total in _TEXT_TOTALS),
            )
            for class_no, token_class in enumerate(json.loads(classes_json or "[]"))
            for rank, token in enumerate(token_class["tokens"])
        }

    def match(self, tokens: Sequence[Element | Text]) -> dict[int, TemplateToken]:
        """Return the roles, keyed by token id, of the classes that are valid on a page.

        Each instance of a valid class has all its tokens in order, and lies between two adjacent tokens of the
        enclosing instance. Tokens that share a vector by chance fail this check and are treated as data. Tokens that
        occur exactly once on every page are exempt: if a page reorders them, each is treated as its own class.
        """
        roles = [
            (token.id, self._roles[token.id])
            for token in tokens
            if token.id in self._roles
        ]
        # Stack of open class instances, outermost first, each mapped to its next expected rank.
        expected_ranks: dict[int, int] = {}
        invalid_classes: set[int] = set()
        for _, role in roles:
            if role.class_no in invalid_classes:
                continue
            if role.rank != expected_ranks.get(role.class_no, 0):
                invalid_classes.add(role.class_no)
                expected_ranks.pop(role.class_no, None)
                continue
            while (
                role.rank
                and (innermost := expected_ranks.popitem()[0]) != role.class_no
            ):
                invalid_classes.add(innermost)
            if role.rank + 1 < role.class_size:
                expected_ranks[role.class_no] = role.rank + 1
        invalid_classes.update(expected_ranks)
        invalid_classes.difference_update(
            role.class_no for token_id, role in roles[:1] if token_id == _ROOT
        )
        return {
            token_id: role
            for token_id, role in roles
            if role.class_no not in invalid_classes
        }


def extract_host(url: Column | str = "url") -> Column:
    """Return the lowercase host and port of a URL, or an empty string if the URL is null or has no host."""
    return F.coalesce(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def page_key() -> Column:
    """Return a hash of ``url`` and ``html``. Duplicate rows get the same key."""
    return F.xxhash64("url", "html")


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer the equivalence ``classes`` for each ``host`` and ``layout`` from the pages' ``url`` and ``html``.

    A class must occur on at least ``min_pages`` pages and a fraction ``min_share`` of the layout's pages, so a template
    has at most ``1 / min_share`` times the tokens of an average page. It must also contain an element: texts that only
    co-occur with each other are a shared passage, not layout. Pages without a host have no template.

    The root layout covers all of a host's pages and is named after the host. Pages with rarer elements move to the
    sub-layout ``<layout>/<marker>``, where ``marker`` is the most frequent such element and occurs on ``marker_pages``
    pages. A sub-layout has less than ``min_share`` of its parent's pages, so the hierarchy is shallow. The parent
    template is then re-inferred from the remaining pages, since layouts may use one element for different purposes.
    """
    if not 0 <= min_share <= 1:
        raise ValueError("The share must lie between 0 and 1")
    is_frequent = F.col("pages") >= min_share * F.col("layout_pages")
    is_element = F.col("token") == F.col("slot")
    keyed_pages = _key_pages_by_host(pages)
    levels = []
    level_pages = keyed_pages.withColumn("layout", F.col("host"))
    layout_markers = [
        level_pages.select(
            "layout", *[F.lit(0).cast("long").alias(name) for name in _MARKER_COLUMNS]
        ).limit(0)
    ]
    while True:
        token_stats, recurring_tokens = _find_frequent_tokens(level_pages, min_pages)
        classes = _build_equivalence_classes(
            recurring_tokens.filter(is_frequent), token_stats
        )
        rare_elements = recurring_tokens.filter(is_element & ~is_frequent).select(
            "layout", "pages", "token"
        )
        markers = Lookup.of(
            rare_elements.toDF("layout", *_MARKER_COLUMNS), ["layout", "marker"]
        )
        if markers.rows.isEmpty():
            templates = union_all([*levels, classes]).join(
                union_all(layout_markers), "layout", "left"
            )
            return templates.select(
                F.substring_index("layout", "/", 1).alias("host"), "*"
            )

        candidate_pages = Lookup.of(
            markers.rows.select("layout").distinct(), ["layout"]
        ).join(level_pages)
        page_markers = markers.join(_explode_elements(candidate_pages))
        top_markers = page_markers.groupBy("host", "page", "layout").agg(
            F.max(F.struct(*_MARKER_COLUMNS)).alias("by")
        )
        sub_layout = F.concat_ws("/", "layout", "by.marker").alias("narrower")
        assignments = Lookup.of(
            top_markers.select("host", "page", sub_layout, "by.*"), ["host", "page"]
        )
        layout_markers.append(
            assignments.rows.select(
                F.col("narrower").alias("layout"), *_MARKER_COLUMNS
            ).distinct()
        )
        level_pages = assignments.join(keyed_pages).select(
            "host", "page", "html", F.col("narrower").alias("layout")
        )

        # The remaining pages have no marker, so all their recurring elements fit in the template.
        token_stats, recurring_tokens = _find_frequent_tokens(
            assignments.join(candidate_pages, "left").filter(
                F.col("narrower").isNull()
            ),
            min_pages,
        )
        refined_classes = _build_equivalence_classes(
            recurring_tokens.filter(is_frequent | is_element), token_stats
        ).withColumnRenamed("classes", "own")
        joined_classes = classes.join(refined_classes, "layout", "left")
        levels.append(
            joined_classes.select(
                "layout", F.coalesce("own", "classes").alias("classes")
            )
        )


def assign_most_specific_layouts(
    pages: DataFrame, sub_templates: DataFrame
) -> DataFrame:
    """Return the ``host``, ``page`` key and most specific ``layout`` of each page with a marker in ``sub_templates``."""
    markers = Lookup.of(
        sub_templates.select("host", "layout", *_MARKER_COLUMNS), ["host", "marker"]
    )
    candidate_pages = Lookup.of(markers.rows.select("host").distinct(), ["host"]).join(
        _key_pages_by_host(pages)
    )
    sorted_markers = F.sort_array(
        F.collect_set(F.struct(*_MARKER_COLUMNS, "layout")), asc=False
    )
    page_markers = (
        markers.join(_explode_elements(candidate_pages))
        .groupBy("host", "page")
        .agg(sorted_markers.alias("steps"))
    )

    def descend(layout: Column, step: Column) -> Column:
        return F.when(
            step["layout"] == F.concat_ws("/", layout, step["marker"]), step["layout"]
        ).otherwise(layout)

    return page_markers.select(
        "host", "page", F.aggregate("steps", F.col("host"), descend).alias("layout")
    )


def _key_pages_by_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        extract_host().alias("host"), page_key().alias("page"), "html"
    ).filter(F.col("host") != "")


def _explode_elements(pages: DataFrame) -> DataFrame:
    """Explode ``html`` into one row per distinct element, with its id as a candidate ``marker``."""

    def extract_element_ids(documents: pa.Array) -> pa.Array:
        ids = (
            {token.id for token in tokenize(html) if isinstance(token, Element)}
            for html in documents.to_pylist()
        )
        return pa.array(list(map(list, ids)), pa.list_(pa.int64()))

    pages_with_ids = pages.withColumn(
        "ids", arrays.map_texts(extract_element_ids, "array<long>", "html")
    )
    return pages_with_ids.withColumn("marker", F.explode("ids")).drop("html", "ids")


def _find_frequent_tokens(
    pages: DataFrame, min_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Return statistics for all tokens, and for those on at least ``min_pages`` pages with ``layout_pages`` added."""
    token_stats = workspace.materialize(_compute_token_statistics(pages, min_pages))
    layout_sizes = token_stats.filter(F.col("token") == _ROOT).select(
        "layout", F.col("pages").alias("layout_pages")
    )
    return token_stats, Lookup.of_stored(layout_sizes, ["layout"]).join(
        token_stats.filter(F.col("pages") >= min_pages)
    )


def _build_equivalence_classes(
    frequent_tokens: DataFrame, token_stats: DataFrame
) -> DataFrame:
    slot_totals = token_stats.groupBy("layout", F.col("slot").alias("token")).agg(
        *[F.sum(n).alias(n) for n in _TEXT_TOTALS]
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("position", "token", *_TEXT_TOTALS))
    )
    classes = (
        frequent_tokens.drop(*_TEXT_TOTALS)
        .join(slot_totals, ["layout", "token"], "left")
        .groupBy("layout", "vector", "pages", "occurrences")
        .agg(
            sorted_tokens.alias("tokens"),
            F.bool_or(F.col("token") == F.col("slot")).alias("has_element"),
        )
        .filter("has_element")
    )
    return classes.groupBy("layout").agg(
        F.sort_array(
            F.collect_list(F.struct("pages", "occurrences", "tokens")), asc=False
        ).alias("classes")
    )


def _compute_token_statistics(pages: DataFrame, min_pages: int) -> DataFrame:
    """Aggregate to one row per layout and element or recurring text. Other texts only add to their slot's totals."""
    fields = ", ".join(f"{name} long" for name in _TOKEN_OCCURRENCE_FIELDS)
    occurrences = pages.select(
        "layout",
        "page",
        arrays.map_texts(
            _extract_token_occurrences, f"array<struct<{fields}>>", "html"
        ).alias("tokens"),
    ).select("layout", "page", F.inline("tokens"))

    token_aggs = {
        "vector": F.sum(F.shiftrightunsigned(F.xxhash64("page", "count"), 36)),
        "pages": F.count("*"),
        "occurrences": F.sum("count"),
        "position": F.sum("position"),
    }
    text_aggs = zip(
        _TEXT_TOTALS,
        (F.sum(F.col("count") * F.col("length")), F.max("length"), F.sum("link_chars")),
    )
    token_stats = occurrences.groupBy("layout", "slot", "token").agg(
        *[expr.alias(name) for name, expr in (*token_aggs.items(), *text_aggs)]
    )

    keep_token = (F.col("token") == F.col("slot")) | (F.col("pages") >= min_pages)
    return token_stats.groupBy(
        "layout",
        "slot",
        F.when(keep_token, F.col("token")).otherwise(F.col("slot")).alias("token"),
    ).agg(
        *[F.max(F.when(keep_token, F.col(name))).alias(name) for name in token_aggs],
        *[F.sum(name).alias(name) for name in _TEXT_TOTALS],
    )


def _extract_token_occurrences(pages: pa.Array) -> pa.Array:
    """Return each page's distinct tokens with counts. An element is its own slot; a text's slot is its parent."""
    rows = []
    for html in pages.to_pylist():
        occurrences: dict[int, list[int]] = {}
        for token in tokenize(html):
            is_text = isinstance(token, Text)
            if token.id not in occurrences:
                slot, length = (
                    (token.parent.id, len(token.text)) if is_text else (token.id, 0)
                )
                occurrences[token.id] = [token.id, slot, token.start, 0, length, 0]
            entry = occurrences[token.id]
            entry[3] += 1
            entry[5] += token.link_chars if is_text else 0
        rows.append(list(map(tuple, occurrences.values())))
    return pa.array(
        rows,
        pa.list_(pa.struct([(name, pa.int64()) for name in _TOKEN_OCCURRENCE_FIELDS])),
    )
