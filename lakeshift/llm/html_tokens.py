"""Tokenize an HTML page into block-level elements and the text blocks between their tags.

A token's id identifies its role. An element's id is a hash of its path from the root, and a text's id is a hash of
the text and its parent element. The same part of a site's layout therefore has the same id on every page.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh64_intdigest

# Tags grouped by their effect on text flow, following the HTML standard's rendering rules.
_INLINE_TAGS = frozenset(
    "a abbr acronym b base bdi bdo big cite code data del dfn em embed font head i img input ins kbd label link mark "
    "meta nobr picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split()
)
_BREAK_TAGS = frozenset("area br col hr html body param".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}
_LAYOUT_TAGS = frozenset(["div", "table", "td"])

_MARKUP = re.compile(
    # Matches a tag (capturing its name and attributes), a comment or a declaration.
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAY_HIDE = re.compile("hidden|none", re.IGNORECASE)
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
_LONG_NUMERIC_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the page's tokens from ``start`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    start: int
    stop: int = 0
    id: int = 0


@dataclass(slots=True, eq=False)
class Text:
    """A block of text, with character references decoded and whitespace collapsed to single spaces."""

    text: str
    link_chars: int
    parent: Element
    start: int
    id: int = 0

    @property
    def plain_chars(self) -> int:
        return len(self.text) - self.link_chars


def tokenize(html: str) -> list[Element | Text]:
    """Return a page's tokens in document order, root first. Malformed HTML is handled roughly as in a browser."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _IGNORED_TAGS:
            builder.end(tag) if is_end_tag else builder.begin(tag, attributes)
        elif not is_end_tag and not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, position
            )
            position = end_match.start() if end_match else len(html)
    builder.add_text(html[position:])
    return _assign_token_ids(builder.finish())


def is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and _HIDING_STYLE.search(attributes["style"]) is not None
        )
    )


class _PageBuilder:
    """Builds tokens from tags and text. Inline elements emit no token and are closed with their enclosing block."""

    def __init__(self) -> None:
        self._current = Element("body", {}, None, 0)
        self._tokens: list[Element | Text] = [self._current]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_holder: Element | None = None
        self._hidden_tags: list[str] = []

    def add_text(self, raw: str) -> None:
        if not self._hidden_tags:
            # Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
            text = (
                unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if self._link_holder:
                self._link_chars += len(text.strip())

    def begin(self, tag: str, raw_attributes: str) -> None:
        if tag in _INLINE_TAGS:
            if tag == "a" and "href" in raw_attributes.lower():
                self._link_holder = self._current
            if (
                tag in self._hidden_tags
                or tag in ("a", "i", "span")
                and _has_hidden_attributes(raw_attributes)
            ):
                self._hidden_tags.append(tag)
            return
        self._end_text()
        if tag not in _BREAK_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._close()
            self._current = Element(
                tag, _parse_attributes(raw_attributes), self._current, len(self._tokens)
            )
            self._tokens.append(self._current)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            if tag == "a":
                self._link_holder = None
            if tag in self._hidden_tags:
                self._hidden_tags.remove(tag)
        elif self._open_tags[tag]:
            self._end_text()
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_text()

    def finish(self) -> list[Element | Text]:
        self._end_text()
        while self._current:
            self._close()
        return self._tokens

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.stop = len(self._tokens)
        self._open_tags[closed.tag] -= 1
        if self._link_holder is closed:
            self._link_holder = None
        return closed.tag

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._tokens.append(
                Text(
                    text,
                    min(self._link_chars, len(text)),
                    self._current,
                    len(self._tokens),
                )
            )
        self._pieces, self._link_chars, self._hidden_tags = [], 0, []


def _parse_attributes(raw: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw)}
        if raw
        else {}
    )


def _has_hidden_attributes(raw_attributes: str) -> bool:
    return _MAY_HIDE.search(raw_attributes) is not None and is_hidden(
        _parse_attributes(raw_attributes)
    )


def _assign_token_ids(tokens: list[Element | Text]) -> list[Element | Text]:
    """Hash each token's path. A segment is a tag plus its first class or id, or its index for unnamed containers."""
    container_counts: Counter[Element] = Counter()
    for token in tokens[1:]:
        if isinstance(token, Text):
            segment = " " + token.text
        elif names := (
            token.attributes.get("class") or token.attributes.get("id", "")
        ).split():
            segment = f"{token.tag}.{_SERIAL_NUMBER.sub('', names[0])}"
        elif token.tag in _LAYOUT_TAGS and token.stop - token.start > 2:
            container_counts[token.parent] += 1
            segment = f"{token.tag} {container_counts[token.parent]}"
        else:
            segment = token.tag
        token.id = xxh64_intdigest(segment.encode(), token.parent.id) >> 1
    return tokens
