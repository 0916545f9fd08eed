"""Lenient single-pass HTML parser that extracts text blocks and their enclosing elements."""

import re
from dataclasses import dataclass
from html import unescape
from itertools import takewhile

# Page zones. A block is OUTSIDE if it has no markup hint of its own but the page indicates the article is elsewhere.
CONTENT, NEUTRAL, OUTSIDE, BOILERPLATE = 1, 0, -1, -2
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Block-level elements, void elements, and elements with an optional end tag.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords that identify page sections, matched against tag names and class, id, role and itemprop values.
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs"
    " button comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog"
    " disclaimer discussion disqus feedback foot footer form gdpr login masthead menu modal nav navbar navigation"
    " newsletter notice notices pager pagination popup promo related replies reply respond share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Names like "has-comments" or "tag-social" describe something related to the element, not the element itself.
_QUALIFIERS = frozenset("category has no tag with without".split())
# Elements whose text is only fallback content, and the sentinel keyword they share with hidden elements.
_FALLBACK_TAGS = frozenset("audio canvas object video".split())
_HIDDEN = "[hidden]"

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_HIDDEN_TAGS_PATTERN = "script|style|title|noscript|template|textarea|select|iframe|svg"
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_HIDDEN_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate long character references: eight digits already exceed Unicode, and int() rejects thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_IDENTIFIER_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's blocks from ``start`` to ``end`` (exclusive).

    ``hint`` is the zone implied by the element's own markup, while ``zone`` also accounts for its ancestors.
    ``in_article`` is a more specific signal than a content hint.
    """

    tag: str
    parent: "Element | None"
    start: int
    hint: int = NEUTRAL
    zone: int = NEUTRAL
    in_article: bool = False
    end: int = 0


@dataclass(slots=True)
class Block:
    """A block of text. ``zone`` and ``in_core`` depend on the whole page and are set by ``page_layout``."""

    text: str
    linked_chars: int
    element: Element
    zone: int = NEUTRAL
    in_core: bool = False

    @property
    def plain_chars(self) -> int:
        return len(self.text) - self.linked_chars


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the non-empty text blocks and the structural elements, both in page order.

    Inline elements are tracked only if they are marked as boilerplate. Unmatched end tags are ignored, and
    unclosed elements are closed with their parent or at the end of the page.
    """
    blocks: list[Block] = []
    elements = [current := Element("", None, 0)]
    open_counts = {"": 1}
    text_buffer: list[str] = []
    linked_chars, in_link = 0, False

    def flush_block() -> None:
        nonlocal linked_chars
        if text := " ".join("".join(text_buffer).split()):
            blocks.append(Block(text, min(linked_chars, len(text)), current))
        text_buffer.clear()
        linked_chars = 0

    def close_element() -> str:
        nonlocal current, in_link
        closed, current, in_link = current, current.parent, False
        closed.end = len(blocks)
        open_counts[closed.tag] -= 1
        return closed.tag

    def open_element(tag: str, keywords: set[str]) -> None:
        nonlocal current
        hint = _infer_zone_hint(keywords, current)
        if hint == BOILERPLATE or tag in _BLOCK_TAGS or open_counts.get(tag):
            flush_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(current.tag, ()):
                close_element()
            in_article = current.in_article or not keywords.isdisjoint(_ARTICLE_WORDS)
            elements.append(
                current := Element(
                    tag, current, len(blocks), hint, hint or current.zone, in_article
                )
            )
            open_counts[tag] = open_counts.get(tag, 0) + 1

    tokens = (
        _MARKUP_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)) + [None] * 4
    )
    for text, closing_slash, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            text_buffer.append(unescape(text))
            linked_chars += in_link and len(text_buffer[-1])
        if not tag:
            continue
        tag = tag.lower()
        if tag in _VOID_TAGS:
            text_buffer.append(" " if tag in ("br", "hr") else "")
        elif closing_slash and open_counts.get(tag):
            flush_block()
            while close_element() != tag:
                pass
        elif closing_slash:
            text_buffer.append(" " if tag in _BLOCK_TAGS else "")
        else:
            # Ignore attributes inside <pre>, where classes such as "comment" are for syntax highlighting.
            open_element(
                tag,
                (
                    {tag}
                    if open_counts.get("pre")
                    else _extract_element_keywords(tag, attributes)
                ),
            )
        if tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
    flush_block()
    while current:
        close_element()
    return blocks, elements


def _extract_element_keywords(tag: str, attributes: str) -> set[str]:
    """Extract keywords from an element's tag and attributes. Skip heading ids, which only repeat the heading text."""
    keywords = {_HIDDEN if tag in _FALLBACK_TAGS else tag}
    for name, value in (
        _ATTRIBUTE_PATTERN.findall(attributes) if tag not in ("html", "body") else ()
    ):
        name = name.lower()
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            keywords.add(_HIDDEN)
        elif (
            name in ("class", "role", "itemprop")
            or name == "id"
            and tag not in HEADING_TAGS
        ):
            for identifier in value.split():
                keywords.update(
                    takewhile(
                        lambda word: word not in _QUALIFIERS,
                        map(str.lower, _IDENTIFIER_WORD_PATTERN.findall(identifier)),
                    )
                )
    return keywords


def _infer_zone_hint(keywords: set[str], parent: Element) -> int:
    # A header inside an article contains the headline, so it is not boilerplate.
    is_page_header = (
        "header" in keywords
        and parent.zone != CONTENT
        and keywords.isdisjoint(_ARTICLE_WORDS)
    )
    if (
        is_page_header
        or _HIDDEN in keywords
        or not keywords.isdisjoint(_BOILERPLATE_WORDS)
    ):
        return BOILERPLATE
    return NEUTRAL if keywords.isdisjoint(_CONTENT_WORDS) else CONTENT
