"""Page-level layout analysis: assign a zone to each block and locate the main article."""

import re
from collections import Counter
from itertools import dropwhile, groupby

from tickerlake.llm.page_blocks import (
    BOILERPLATE,
    CONTENT,
    HEADING_TAGS,
    NEUTRAL,
    OUTSIDE,
    Block,
    Element,
    parse_blocks,
)

PROSE_TAGS = frozenset(["p", "blockquote", "pre", *HEADING_TAGS])

# Headings of comment sections and related-article lists, in English, German, French and Spanish.
_SIDE_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |reader |user )?(?:comments|replies|kommentare|commentaires|comentarios)"
    r"|1 comment|\d+ responses|leave a (?:comment|reply)|related (?:articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
# Minimum unlinked characters for a block to count as a paragraph, and the extra weight of those under a headline.
_MIN_PARAGRAPH_CHARS = 80
_OPENING_WEIGHT = 2
# Maximum number of blocks, such as a byline and a summary, between a headline and the article body.
_LEAD_BLOCKS = 2


def analyze_page_layout(html: str) -> list[Block]:
    """Return the page's blocks with ``zone`` and ``in_core`` set. The core is the article's most likely location."""
    blocks, elements = parse_blocks(html)
    _assign_zones(blocks, elements)
    _mark_side_sections(blocks)
    _mark_core(blocks)
    if any(block.zone == CONTENT for block in blocks):
        for block in blocks:
            block.zone = block.zone or OUTSIDE
    return blocks


def _assign_zones(blocks: list[Block], elements: list[Element]) -> None:
    """Propagate zones down the tree. Descendants of boilerplate are boilerplate, unless it wraps the article.

    A wrapper, such as a page-wide form or an unclosed menu, contains most of the text, all text marked as
    content, and a headline or a ``main`` element. If an ``article`` element contains the headline, less
    specific content hints outside it are ignored.
    """
    total_chars, content_chars, headline_counts = (
        dict.fromkeys(elements, 0) for _ in range(3)
    )
    for block in blocks:
        total_chars[block.element] += len(block.text)
        content_chars[block.element] += len(block.text) * (
            block.element.zone == CONTENT
        )
    for element in reversed(elements[1:]):
        total_chars[element.parent] += total_chars[element]
        content_chars[element.parent] += content_chars[element]
        headline_counts[element.parent] += headline_counts[element] + (
            element.tag in ("h1", "main")
        )
    root = elements[0]
    for element in elements[1:]:
        is_wrapper = (
            headline_counts[element]
            and 2 * total_chars[element] > total_chars[root]
            and content_chars[element] == content_chars[root]
        )
        effective_hint = (
            NEUTRAL if is_wrapper and element.hint == BOILERPLATE else element.hint
        )
        element.zone = (
            BOILERPLATE
            if element.parent.zone == BOILERPLATE
            else effective_hint or element.parent.zone
        )
    articles = {
        candidate
        for candidate in elements
        if candidate.tag == "article"
        and candidate.zone == CONTENT
        and headline_counts[candidate]
    }
    for element in elements[1:] if articles else ():
        if element.zone == CONTENT and element not in articles:
            element.zone = element.parent.zone
    for block in blocks:
        block.zone = block.element.zone


def _mark_side_sections(blocks: list[Block]) -> None:
    """Mark sections under headings like "12 comments" as boilerplate.

    A section ends with the heading's parent or at the next heading of the same or a higher level. It is treated
    as a regular section if a content heading of the same level follows it.
    """
    headings = {
        index: block
        for index, block in enumerate(blocks)
        if block.element.tag in HEADING_TAGS
    }
    side_indices = {
        index
        for index, block in headings.items()
        if _SIDE_HEADING_PATTERN.fullmatch(block.text)
    }
    last_content_heading = {
        block.element.tag: index
        for index, block in headings.items()
        if block.zone == CONTENT and index not in side_indices
    }
    section_end, section_tag = 0, ""
    for index, block in enumerate(blocks):
        tag = block.element.tag
        if index in headings and (index >= section_end or tag <= section_tag):
            is_side_section = (
                index in side_indices
                and tag != "h1"
                and last_content_heading.get(tag, -1) < index
            )
            section_end = block.element.parent.end if is_side_section else 0
            section_tag = tag
        if index < section_end:
            block.zone = BOILERPLATE


def _mark_core(blocks: list[Block]) -> None:
    """Set ``in_core`` on the blocks of the densest element and on a headline just before it.

    A core that starts with its own headline is treated as the full article, even if an ancestor is marked as content.
    """
    container = _find_densest_element(_drop_boilerplate(blocks))
    if not container:
        return
    core_blocks = _drop_boilerplate(blocks[container.start : container.end])
    is_full_article = core_blocks[0].element.tag == "h1" and container.tag not in (
        "header",
        "section",
    )
    if core_blocks[0].element.tag not in HEADING_TAGS:
        lead_blocks = _drop_before_headline(
            _drop_boilerplate(blocks[: container.start])[-_LEAD_BLOCKS - 1 :]
        )
        if all(
            block.plain_chars > block.linked_chars or block.zone == CONTENT
            for block in lead_blocks
        ):
            core_blocks += lead_blocks
    for block in core_blocks:
        block.in_core = True
    if is_full_article and len(_get_paragraph_lengths(core_blocks)) > 1:
        for block in _drop_boilerplate(blocks):
            if not block.in_core and not block.element.in_article:
                block.zone = OUTSIDE


def _find_densest_element(blocks: list[Block]) -> Element | None:
    """Return the element whose paragraphs have the most unlinked text, weighting those under a headline higher."""
    scores: Counter[Element] = Counter()

    def add_score(container: Element, n_chars: int) -> None:
        scores[container] += 3 * n_chars
        # Score the parent too, so an article split into similar-sized sections outscores each of them.
        scores[container.parent or container] += 2 * n_chars

    for block in blocks:
        add_score(
            block.element.parent if block.element.tag in PROSE_TAGS else block.element,
            block.plain_chars,
        )
    for parent, siblings in groupby(blocks, lambda block: block.element.parent):
        if opening_blocks := _drop_before_headline(list(siblings))[1:]:
            # A single paragraph may be a summary, with the article in the next element.
            lengths = _get_paragraph_lengths(opening_blocks)
            add_score(
                parent,
                _MIN_PARAGRAPH_CHARS
                + (_OPENING_WEIGHT * sum(lengths) if len(lengths) > 1 else 0),
            )
    return max(scores, key=scores.get, default=None)


def _drop_boilerplate(blocks: list[Block]) -> list[Block]:
    return [block for block in blocks if block.zone != BOILERPLATE]


def _drop_before_headline(blocks: list[Block]) -> list[Block]:
    return list(dropwhile(lambda block: block.element.tag != "h1", blocks))


def _get_paragraph_lengths(blocks: list[Block]) -> list[int]:
    lengths = (
        block.plain_chars for block in blocks if block.element.tag not in HEADING_TAGS
    )
    return [length for length in lengths if length >= _MIN_PARAGRAPH_CHARS]
