"""Extract the main text of web pages using per-host templates.

Pages are scanned twice, once to infer the templates and once to apply them. They are not shuffled as long as the
templates table is small enough to broadcast. Hosts with multiple layouts need an extra scan per layout level, and
the table of their pages assigned to sublayouts must also be small enough to broadcast.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift import workspace
from lakeshift.llm.documents import sanitize_text
from lakeshift.llm.html_slots import extract_article_text
from lakeshift.llm.html_templates import (
    Template,
    infer_templates,
    extract_host,
    assign_most_specific_layouts,
    page_key,
)
from lakeshift.operators.lookup import Lookup


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's article ``text`` and its code point count ``n_chars``, using ``url`` and the full ``html``.

    The text contains the article's blocks in document order, one per line, excluding menus, headers, footers,
    sidebars, notices, ads, forms, scripts and reader comments. ``templates`` is the output of ``infer_templates``;
    by default it is inferred from ``pages``.

    Null pages, empty pages and pages without an article produce empty text. If the URL is null or the host has too
    few pages for a template, extraction uses only the page's own markup. Duplicate rows are preserved, and
    duplicates of a page do not cause its article to be treated as part of the template.
    """

    @F.arrow_udf("string")
    def extract_text(documents: pa.Array, classes: pa.Array) -> pa.Array:
        classes = classes.dictionary_encode(null_encoding="encode")
        template_chains = [
            list(map(Template, (lines or "").split("\n")))
            for lines in classes.dictionary.to_pylist()
        ]
        chain_indices = classes.indices.to_pylist()
        texts = (
            extract_article_text(html.as_py(), *template_chains[i])
            for html, i in zip(documents, chain_indices)
        )
        return pa.array(texts, pa.string(), size=len(documents))

    templates = infer_templates(pages) if templates is None else templates
    joined = _join_templates(
        pages,
        workspace.materialize(templates.withColumn("classes", F.to_json("classes"))),
    )
    with_text = joined.select(
        "page",
        extract_text.asNondeterministic()(sanitize_text("page.html"), "classes").alias(
            "text"
        ),
    )
    extracted = with_text.select(
        F.col("page").withField("text", F.col("text")).alias("page")
    ).select("page.*")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each row as a ``page`` struct with its layouts' ``classes``, one JSON line each, most general first."""
    sublayouts = templates.filter(F.col("marker").isNotNull())
    class_lookup = Lookup.of_stored(templates.select("layout", "classes"), ["layout"])
    if sublayouts.isEmpty():
        return class_lookup.join(
            pages.select(extract_host().alias("layout"), F.struct("*").alias("page")),
            "left",
        )

    keyed_pages = pages.select(
        extract_host().alias("host"),
        page_key().alias("page"),
        F.struct("*").alias("row"),
    )
    with_layout = Lookup.of(
        assign_most_specific_layouts(pages, sublayouts), ["host", "page"]
    ).join(keyed_pages, "left")
    with_layout = with_layout.select(
        F.coalesce("layout", "host").alias("layout"), F.col("row").alias("page")
    )

    segments = F.split("layout", "/")
    prefixes = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )
    ancestors = class_lookup.join(
        templates.select(
            F.col("layout").alias("last"),
            F.posexplode(prefixes).alias("depth", "layout"),
        )
    )
    json_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("depth", "classes")))["classes"], "\n"
    )
    template_chains = (
        ancestors.groupBy("last").agg(json_lines).toDF("layout", "classes")
    )
    return Lookup.of(template_chains, ["layout"]).join(with_layout, "left")
