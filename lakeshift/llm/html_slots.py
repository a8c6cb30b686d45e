"""Extract the article text from the data slots of a page template.

A slot is an element role together with the text that fills it. The template identifies which texts are static, which
parts repeat, and what each slot holds across the host: links, a few recurring notices, or page-specific text.
For elements missing from the template, statistics from the page itself replace the host-level statistics.

The article is the container whose slots hold the most unique text, from its headline to the next static template text.
"""

import math
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice

from lakeshift.llm.html_markup import HEADINGS, Markup, iter_self_and_ancestors
from lakeshift.llm.html_templates import MIN_PAGES, TemplateToken, Template
from lakeshift.llm.html_tokens import Element, Text, tokenize

_PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre th ul".split()
)
_PROSE_AND_TABLE_TAGS = _PROSE_TAGS | frozenset(
    "colgroup table tbody td tfoot thead tr".split()
)
_RECORD_TAGS = frozenset(["article", "div", "li"])

_MAX_LINK_DENSITY = 0.5
_RECORD_DISCOUNT = 0.2
_SEMANTIC_MARKUP_BONUS = 3
_HEADLINE_BONUS = 2
_MIN_CONTINUATION_WEIGHT = 0.25
# A slot whose recurrence exceeds the main slot's by this factor is treated as rotating notices.
_ROTATION_OF_BOXES, _ROTATION_OF_PROSE = 2, 5
# Below this page count or fraction, a shared paragraph may be a coincidental quotation rather than boilerplate.
_PAGES_TO_FIX_A_PARAGRAPH = 5
_SHARE_TO_FIX_A_PARAGRAPH = 0.9


@dataclass
class _Slot:
    """The texts that share a role on a page, and their nearest non-repeating container element."""

    texts: list[Text]
    role: TemplateToken
    container: Element
    record: Element | None

    @property
    def id(self) -> int:
        return self.texts[0].parent.id

    @property
    def tag(self) -> str:
        return self.texts[0].parent.tag

    @property
    def is_menu(self) -> bool:
        return self.role.link_chars > _MAX_LINK_DENSITY * self.role.chars

    @property
    def recurrence(self) -> float:
        return self.role.chars / self.role.distinct_chars

    @cached_property
    def weight(self) -> float:
        """The geometric mean of the non-link text length on this page and the average unique text length per page."""
        plain_chars = sum(text.plain_chars for text in self.texts)
        return math.sqrt(plain_chars * self.role.distinct_chars / self.role.pages) * (
            _RECORD_DISCOUNT if self.record else 1
        )


def extract_article_text(
    html: str, template: Template, *sub_templates: Template
) -> str:
    """Return the article's text blocks in order, one per line, using the host template and any sub-layout templates.

    If two templates agree on the main slot, each removes the boilerplate it recognizes. If they disagree, the more
    specific one takes precedence, unless its pages are only duplicates of each other.
    """
    tokens = tokenize(html)
    roles = template.match(tokens)
    main_slot, article = _extract_article(tokens, roles)
    for sub_template in sub_templates:
        is_matched = main_slot is not None and main_slot.id in roles
        if is_matched and _adds_only_content(tokens, roles, main_slot.container):
            break
        sub_roles = sub_template.match(tokens)
        sub_main_slot, sub_article = _extract_article(tokens, sub_roles)
        if is_matched and not (
            sub_main_slot
            and sub_main_slot.role.pages >= MIN_PAGES * sub_main_slot.recurrence
        ):
            break
        if is_matched and sub_main_slot.id == main_slot.id:
            article_texts = set(article)
            sub_article = [
                text
                for text in sub_article
                if text in article_texts or text.parent.id not in roles
            ]
        roles, main_slot, article = sub_roles, sub_main_slot, sub_article
    return "\n".join(text.text for text in article)


def _adds_only_content(
    tokens: Sequence[Element | Text],
    roles: dict[int, TemplateToken],
    container: Element,
) -> bool:
    """Return whether all elements missing from the template are prose or table elements inside the container."""
    unmatched = (
        token
        for token in tokens
        if isinstance(token, Element) and token.id not in roles
    )
    return all(
        element.tag in _PROSE_AND_TABLE_TAGS
        and container.start < element.start < container.stop
        for element in unmatched
    )


def _extract_article(
    tokens: Sequence[Element | Text], roles: dict[int, TemplateToken]
) -> tuple[_Slot | None, list[Text]]:
    """Return the main content slot and the article's text blocks according to a single template."""
    markup = Markup(tokens, roles)
    slots = _build_slots(markup.outside_furniture(), tokens, roles)
    template_texts = _find_template_texts(slots, roles)
    slots = [
        replace(slot, texts=texts)
        for slot in slots
        if (texts := [text for text in slot.texts if text not in template_texts])
    ]
    if not (prose_slots := [slot for slot in slots if not slot.is_menu]):
        return None, []
    main_slot = _select_main_slot(prose_slots, markup)
    content = sorted(
        (text for slot in slots for text in _filter_content_texts(slot, main_slot)),
        key=lambda text: text.start,
    )
    containers = _with_continuations(
        markup.article_around(main_slot.container), prose_slots, main_slot
    )
    article = _collect_texts_from_headline(content, containers, main_slot, roles)
    return main_slot, _drop_labelled_sections(
        article, template_texts, main_slot, containers[-1]
    )


def _build_slots(
    texts: Iterable[Text],
    tokens: Sequence[Element | Text],
    roles: dict[int, TemplateToken],
) -> list[_Slot]:
    texts_by_role: dict[int, list[Text]] = defaultdict(list)
    for text in texts:
        texts_by_role[text.parent.id].append(text)
    token_counts = Counter(token.id for token in tokens)

    def is_repeated(element: Element) -> bool:
        return (
            roles[element.id].repeats
            if element.id in roles
            else token_counts[element.id] > 1
        )

    slots = []
    for role_id, slot_texts in texts_by_role.items():
        record = None
        for container in iter_self_and_ancestors(slot_texts[0].parent):
            if not is_repeated(container) and container.tag not in _PROSE_TAGS:
                break
            if (
                container.tag in _RECORD_TAGS
                and is_repeated(container)
                and container.stop - container.start > 3
            ):
                record = container
        if role_id not in roles or not roles[role_id].chars:
            chars = sum(len(text.text) for text in slot_texts)
            role = TemplateToken(
                -1,
                0,
                1,
                1,
                len(slot_texts) > 1,
                chars,
                chars,
                sum(text.link_chars for text in slot_texts),
            )
        else:
            role = roles[role_id]
        slots.append(_Slot(slot_texts, role, container, record))
    return slots


def _find_template_texts(
    slots: list[_Slot], roles: dict[int, TemplateToken]
) -> set[Text]:
    """Return the static texts that belong to the template itself.

    Duplicate pages share every text, so they count as a single observation. The duplication factor is estimated
    from the slot with the most distinct text.
    """
    reference_slot = max(
        slots,
        key=lambda slot: (not slot.is_menu, slot.role.distinct_chars),
        default=None,
    )

    def is_static(text_role: TemplateToken, slot: _Slot) -> bool:
        if (
            2 * text_role.pages <= slot.role.pages
            or text_role.pages < 2 * reference_slot.recurrence
        ):
            return False
        is_frequent = text_role.pages >= max(
            _PAGES_TO_FIX_A_PARAGRAPH,
            _SHARE_TO_FIX_A_PARAGRAPH * reference_slot.role.pages,
        )
        return text_role.class_no == slot.role.class_no or is_frequent

    return {
        text
        for slot in slots
        for text in slot.texts
        if text.id in roles and is_static(roles[text.id], slot)
    }


def _select_main_slot(slots: list[_Slot], markup: Markup) -> _Slot:
    """Return the highest-weighted slot in the highest-weighted container, breaking ties by document order."""
    weights: Counter[Element] = Counter()
    for slot in slots:
        weights[slot.container] += slot.weight
    for container in {slot.container for slot in slots if slot.tag == "h1"}:
        weights[container] *= _HEADLINE_BONUS
    for container in filter(markup.is_content, weights):
        weights[container] *= _SEMANTIC_MARKUP_BONUS
    return max(slots, key=lambda slot: (weights[slot.container], slot.weight))


def _filter_content_texts(slot: _Slot, main_slot: _Slot) -> list[Text]:
    """Return a slot's texts, excluding menus, notices, and records that follow the article, such as comments."""
    if slot is not main_slot:
        max_ratio = _ROTATION_OF_BOXES if slot.tag == "div" else _ROTATION_OF_PROSE
        is_notice = (
            slot.recurrence > max_ratio * main_slot.recurrence
            and 2 * slot.role.pages > main_slot.role.pages
        )
        is_comment = (
            slot.record
            and not main_slot.record
            and slot.texts[0].start > main_slot.texts[-1].start
        )
        if is_comment or is_notice or slot.is_menu and slot.tag != "h1":
            return []
    check_link_density = slot.tag in ("body", "div")
    return [
        text
        for text in slot.texts
        if not (
            check_link_density and text.link_chars > _MAX_LINK_DENSITY * len(text.text)
        )
    ]


def _with_continuations(
    container: Element, slots: list[_Slot], main_slot: _Slot
) -> list[Element]:
    """Return the container and its matching siblings under the same headline, e.g. for an article split by ads."""
    if not any(
        slot.tag == "h1"
        and slot.container is container.parent
        and container.parent.parent
        for slot in slots
    ):
        return [container]
    matching_siblings = {
        slot.container
        for slot in slots
        if slot.container.parent is container.parent
        and (slot.container.tag, slot.container.attributes)
        == (container.tag, container.attributes)
        and slot.tag == main_slot.tag
        and slot.weight >= _MIN_CONTINUATION_WEIGHT * main_slot.weight
        and not slot.record
    }
    return sorted(matching_siblings | {container}, key=lambda element: element.start)


def _collect_texts_from_headline(
    texts: list[Text],
    containers: list[Element],
    main_slot: _Slot,
    roles: dict[int, TemplateToken],
) -> list[Text]:
    """Return the texts in the containers, plus the headline and intro paragraphs if the headline precedes them."""
    starts = [container.start for container in containers]
    first = containers[0]
    contained = [
        text
        for text in texts
        if first.start < text.start < containers[bisect(starts, text.start) - 1].stop
    ]
    if headline := next((text for text in contained if text.parent.tag == "h1"), None):
        article_start = min(headline.start, main_slot.texts[0].start)
        return [
            text
            for text in contained
            if text.start >= article_start or text.parent.tag in _PROSE_TAGS
        ]

    preceding = [text for text in texts if text.start < first.start]
    nearby = [
        text
        for text in preceding
        if first.parent in islice(iter_self_and_ancestors(text.parent), 3)
    ]
    headlines = [
        text for text in preceding if text.parent.tag == "h1" and not text.link_chars
    ]
    if not (
        headlines := headlines or [text for text in nearby if text.parent.tag == "h2"]
    ):
        return contained
    headline = headlines[-1]
    headline_container = headline.parent.parent

    def is_intro_container(container: Element) -> bool:
        """Return whether this is the headline's container, or one the template places between headline and article."""
        if (
            headline_container.parent
            and container.parent is headline_container is first.parent
            and container.id in roles
            and first.id in roles
        ):
            return (
                roles[container.id].class_no == roles[first.id].class_no
                and roles[container.id].rank < roles[first.id].rank
            )
        return container is headline_container

    intro_candidates = (
        text
        for text in preceding
        if text.start > headline.start and text.parent.tag in _PROSE_TAGS
    )
    return [
        headline,
        *(text for text in intro_candidates if is_intro_container(text.parent.parent)),
        *contained,
    ]


def _drop_labelled_sections(
    texts: list[Text],
    template_texts: set[Text],
    main_slot: _Slot,
    last_container: Element,
) -> list[Text]:
    """Drop nested containers that hold a static template label or follow the first such label after the main text."""
    labels = [text for text in template_texts if text.parent.tag not in ("td", "th")]
    if not labels:
        return texts
    last_content_start = max(main_slot.texts[-1].start, last_container.start)
    cutoff = min(
        (label.start for label in labels if label.start > last_content_start),
        default=math.inf,
    )
    required_texts = {
        main_slot.texts[0],
        *(text for text in texts if text.parent.tag == "h1"),
    }
    article_ancestors = {
        ancestor
        for text in required_texts
        for ancestor in iter_self_and_ancestors(text.parent)
    }
    labelled_containers = {
        _find_container(label) for label in labels
    } - article_ancestors

    def is_article_text(text: Text) -> bool:
        if (
            text.parent.id == main_slot.texts[0].parent.id
            or _find_container(text) in article_ancestors
        ):
            return True
        return text.start < cutoff and labelled_containers.isdisjoint(
            iter_self_and_ancestors(text.parent)
        )

    return list(filter(is_article_text, texts))


def _find_container(text: Text) -> Element | None:
    """Return the text's nearest ancestor that is not a prose element (paragraph, heading, list, etc.)."""
    return next(
        (
            ancestor
            for ancestor in iter_self_and_ancestors(text.parent)
            if ancestor.tag not in _PROSE_TAGS
        ),
        None,
    )
