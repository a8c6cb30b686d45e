"""Classify a page's elements as boilerplate or article content based on their markup."""

import re
from collections.abc import Container, Iterator, Sequence
from itertools import accumulate

from lakeshift.llm.html_tokens import Element, Text, is_hidden

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in class names, IDs and roles, that indicate an element's purpose.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies share sidebar social sponsor sponsored subscribe topbar".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Class names that describe an element's features or topic rather than its purpose, e.g. "has-sidebar".
_QUALIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_MAX_ANCESTORS = 64


class Markup:
    """Semantic markup hints for one page's elements. ``template_ids`` holds the IDs of the template's tokens."""

    def __init__(
        self, tokens: Sequence[Element | Text], template_ids: Container[int]
    ) -> None:
        self._tokens = tokens
        self._template = template_ids
        self._words = {
            token: _extract_markup_words(token)
            for token in tokens
            if isinstance(token, Element)
        }
        non_template_chars = (
            t.plain_chars if isinstance(t, Text) and t.id not in template_ids else 0
            for t in tokens
        )
        is_h1_or_main = (
            isinstance(token, Element) and token.tag in ("h1", "main")
            for token in tokens
        )
        self._chars_before = list(accumulate(non_template_chars, initial=0))
        self._anchors_before = list(accumulate(is_h1_or_main, initial=0))

    def outside_furniture(self) -> Iterator[Text]:
        """Yield the text nodes outside boilerplate elements, plus any headlines inside headers."""
        position = 0
        while position < len(self._tokens):
            token = self._tokens[position]
            position = position + 1
            if isinstance(token, Text):
                yield token
                continue
            boilerplate_hints = (
                self._words[token] & _BOILERPLATE_WORDS
                | {token.tag} & _BOILERPLATE_TAGS
            )
            if (
                boilerplate_hints or is_hidden(token.attributes)
            ) and not self._wraps_page(token):
                if boilerplate_hints == {"header"}:
                    yield from self._headlines(token)
                position = token.stop

    def is_content(self, element: Element) -> bool:
        return any(
            self._words[ancestor] & _CONTENT_WORDS
            for ancestor in iter_self_and_ancestors(element)
        )

    def article_around(self, body: Element) -> Element:
        """Return the enclosing ``<article>``, or else expand ``body`` through consecutive article-keyword parents."""
        article = body
        for ancestor in iter_self_and_ancestors(body):
            if ancestor.tag == "article":
                return ancestor
            if ancestor is article.parent and self._words[ancestor] & _ARTICLE_WORDS:
                article = ancestor
        return article

    def _wraps_page(self, element: Element) -> bool:
        """Check whether a form or generic container holds an ``<h1>`` or ``<main>`` and most non-template text."""
        return (
            (element.tag == "form" or element.tag not in _BOILERPLATE_TAGS)
            and self._anchors_before[element.stop] > self._anchors_before[element.start]
            and 2
            * (self._chars_before[element.stop] - self._chars_before[element.start])
            >= self._chars_before[-1]
        )

    def _headlines(self, header: Element) -> Iterator[Text]:
        """Yield all headings in a content header, or the ``<h1>`` of a site header if it varies between pages."""
        for token in self._tokens[header.start : header.stop]:
            if isinstance(token, Text) and token.parent.tag in HEADINGS:
                varies = (
                    token.parent.tag == "h1"
                    and token.parent.id in self._template
                    and token.id not in self._template
                )
                if varies or self.is_content(header):
                    yield token


def iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and its ancestors up to a limit, since unclosed tags can nest thousands of levels deep."""
    for _ in range(_MAX_ANCESTORS):
        if element is None:
            return
        yield element
        element = element.parent


def _extract_markup_words(element: Element) -> set[str]:
    if (
        not element.attributes
        or element.tag in HEADINGS
        or element.tag in ("thead", "tr")
    ):
        return {element.tag}
    attr_text = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return {
        element.tag,
        *(
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _QUALIFIER_PATTERN.sub("", attr_text)
            )
        ),
    }
