"""Extract tables, cells, attributes and text from HTML using Spark regular expressions.

The patterns scan a page token by token without backtracking, so they are safe on pages of any length and
do not match markup inside comments, scripts or attribute values. As in a browser, a cell or row is implicitly
closed by the next one, and unclosed elements end at the end of the page.

Regular expressions cannot track nesting, so array functions handle it: the page is split into fragments at a
tag's start and end tags, and each fragment is assigned a depth. Run time is linear in page size at any depth.
"""

import html
import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    flatten,
    from_json,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from tickerlake.functions.binding import let

# Possessive groups never backtrack, so character classes inside them use Java's faster greedy quantifiers.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+"""
_ATTRIBUTE_PATTERN = (
    r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_TAG_PATTERN = rf"</?[a-z]{_ATTRIBUTES_PATTERN}>?+"
_MARKUP_PATTERN = (
    rf"<(?>(?!script\b|style\b)/?[a-z]{_ATTRIBUTES_PATTERN}>?"
    r"|!--.*?(?:-->|\z)"
    r"|script.*?(?:</script\s*>|\z)"
    r"|style.*?(?:</style\s*>|\z)"
    r"|[!?][^>]*>?)"
)
# Fast path: most tags are short, like <td> or </a>, so trying them first is much faster.
_SHORT_TAG_PATTERN = "</?[a-z][a-z]?>"
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Spark map lookups are linear scans, so put the HTML 4 entities first.
_ENTITY_NAMES = sorted(
    html5, key=lambda name: name2codepoint.get(name.rstrip(";"), 0x110000)
)
_NAMED_ENTITIES = json.dumps({f"&{name}": html5[name] for name in _ENTITY_NAMES})
_NAMES_WITHOUT_SEMICOLON = "|".join(name for name in html5 if not name.endswith(";"))
# Browsers decode numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252_CHARS = "".join(
    html.unescape(f"&#{code_point};") for code_point in range(128, 160)
)


def tables(page: Column, css_class: str) -> Column:
    """Return all tables with class ``css_class`` in document order, for use with ``extract_table_rows``.

    Nested tables without the class are flattened, so their content becomes part of the enclosing cell.
    Nested tables with the class are returned separately.
    """
    start_tag_pattern = f"(?is)^{_start_tag_with_class_pattern('table', css_class)}"
    structural_tag_pattern = rf"(?is)\G({_tokens_until_pattern(_start_or_end_tag_pattern('t(?:able|[rdh]|head|body|foot)'))}){_TAG_PATTERN}"

    def flatten_unmatched_tables(fragments: Column, class_matches: Column) -> Column:
        def preserve_fragment(entry: Column) -> Column:
            is_last = get(fragments, entry.place + 1).startswith("</")
            content = regexp_replace(
                fragments[entry.place], f"(?is)^(?=</){_TAG_PATTERN}", ""
            )
            return _with_position(
                entry,
                when(is_last, concat(content, lit("</table>"))).otherwise(content),
            )

        def flatten_fragment(entry: Column) -> Column:
            return _with_position(
                entry,
                regexp_replace(fragments[entry.place], structural_tag_pattern, "$1<i>"),
            )

        def rewrite_group(group: Column) -> Column:
            has_class = class_matches[group[0].place]
            return when(has_class, transform(group, preserve_fragment)).otherwise(
                transform(group, flatten_fragment)
            )

        return array_join(
            sort_array(
                flatten(
                    transform(_group_fragments_by_element(fragments), rewrite_group)
                )
            ).html,
            "",
        )

    def split_tables(fragments: Column) -> Column:
        def concat_group(group: Column) -> Column:
            return _with_position(
                group[0],
                array_join(transform(group, lambda entry: fragments[entry.place]), ""),
            )

        table_groups = F.filter(
            _group_fragments_by_element(fragments), lambda group: group[0].depth > 0
        )
        return sort_array(transform(table_groups, concat_group)).html

    def extract_tables(fragments: Column) -> Column:
        def select_matching_tables(class_matches: Column) -> Column:
            unnested_tables = let(
                _split_at_tag(
                    flatten_unmatched_tables(fragments, class_matches), "table"
                ),
                split_tables,
            )
            return when(_has_nested_elements(fragments), unnested_tables).otherwise(
                F.filter(fragments, lambda _, index: class_matches[index])
            )

        return let(
            transform(fragments, lambda fragment: fragment.rlike(start_tag_pattern)),
            select_matching_tables,
        )

    return let(_split_at_tag(page, "table"), extract_tables)


def find_first_element(page: Column, tag: str, css_class: str) -> Column:
    """Return the first ``tag`` element with class ``css_class``, or null."""
    # Capture the rest of the page only if a nested element of the same tag opens before the first end tag.
    content_pattern = rf"{_TAG_PATTERN}{_tokens_until_pattern(_start_or_end_tag_pattern(tag))}(?:{_start(tag)}.*)?"

    def truncate_at_end_tag(fragments: Column) -> Column:
        outside_entries = F.filter(
            _compute_nesting_depths(fragments),
            lambda entry: (entry.depth <= 0) & (entry.place > 0),
        )
        return array_join(
            F.slice(
                fragments,
                1,
                coalesce(array_min(outside_entries.place), size(fragments)),
            ),
            "",
        )

    return let(
        _split_at_tag(
            _find_first(
                page,
                rf"^{_tokens_until_pattern(_start_tag_with_class_pattern(tag, css_class))}({content_pattern})",
            ),
            tag,
        ),
        truncate_at_end_tag,
    )


def find_first_tag(fragment: Column, tag: str) -> Column:
    """Return the first start tag named ``tag``, or null."""
    return _find_first(
        fragment, rf"^{_tokens_until_pattern(_start(tag))}({_TAG_PATTERN})"
    )


def extract_table_rows(table: Column) -> Column:
    """Extract the rows of a table returned by ``tables``."""
    return _find_all(
        table, _table_part_pattern("tr", ends_at=r"</?t(?:r|head|body|foot)[\s/>]")
    )


def row_cells(row: Column) -> Column:
    """Extract the ``td`` cells of a row."""
    return _find_all(row, _table_part_pattern("td", ends_at=r"<(?:/?td|th)[\s/>]"))


def get_attribute(tag: Column, name: str) -> Column:
    """Return the decoded value of a start tag's attribute: empty if it has no value, null if it is absent."""
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    raw_value = get(
        _find_all(tag, rf"^<[^\s/>]++{_attribute_prefix_pattern(name)}{value_pattern}"),
        0,
    )
    return let(raw_value, lambda raw: _decode_entities(raw, in_attribute=True))


def text(fragment: Column) -> Column:
    """Extract plain text by removing markup, decoding entities and stripping surrounding whitespace."""
    return strip(
        let(regexp_replace(fragment, f"(?is){_MARKUP_PATTERN}", ""), _decode_entities)
    )


def strip(value: Column) -> Column:
    """Strip surrounding Unicode whitespace. ``trim`` would leave line breaks and non-breaking spaces."""
    return btrim(value, lit(_WHITESPACE))


def _find_all(fragment: Column, pattern: str) -> Column:
    return regexp_extract_all(fragment, lit(f"(?is){pattern}"), 1)


def _find_first(fragment: Column, pattern: str) -> Column:
    return let(
        regexp_extract(fragment, f"(?is){pattern}", 1),
        lambda match: when(match != "", match),
    )


def _start(tag: str) -> str:
    return rf"<{tag}(?=[\s/>])"


def _attribute_prefix_pattern(name: str) -> str:
    name_pattern = rf"{name}(?=[\s/>=])"
    return rf"(?:[\s/]*+(?!{name_pattern}){_ATTRIBUTE_PATTERN})*+[\s/]*+{name_pattern}"


def _start_tag_with_class_pattern(tag: str, css_class: str) -> str:
    class_pattern = rf"(?-i:\Q{css_class}\E)"
    class_list_pattern = rf"""(?:"(?:[^"]*?\s)?{class_pattern}[\s"]|'(?:[^']*?\s)?{class_pattern}[\s']|{class_pattern}[\s>])"""
    return rf"{_start(tag)}{_attribute_prefix_pattern('class')}\s*+=\s*+{class_list_pattern}"


def _start_or_end_tag_pattern(tag: str) -> str:
    return rf"</?{tag}[\s/>]"


def _tokens_until_pattern(stop_pattern: str) -> str:
    """Build a pattern that consumes tokens up to the first one starting with ``stop_pattern``."""
    return rf"(?>[^<]*)(?:(?!{stop_pattern})(?:{_SHORT_TAG_PATTERN}|{_MARKUP_PATTERN}|<)[^<]*)*+"


def _table_part_pattern(tag: str, ends_at: str) -> str:
    return rf"\G{_tokens_until_pattern(_start(tag))}({_TAG_PATTERN}{_tokens_until_pattern(ends_at)})"


def _split_at_tag(fragment: Column, tag: str) -> Column:
    """Split HTML before each start or end tag named ``tag``. The first fragment holds any leading content."""
    return _find_all(
        concat(lit("<i>"), fragment),
        rf"({_TAG_PATTERN}{_tokens_until_pattern(_start_or_end_tag_pattern(tag))})",
    )


def _has_nested_elements(fragments: Column) -> Column:
    """Detect nesting by checking for two consecutive start tags."""

    def is_nested_start(fragment: Column, index: Column) -> Column:
        return (
            (index > 1)
            & ~fragment.startswith("</")
            & ~get(fragments, index - 1).startswith("</")
        )

    return size(F.filter(fragments, is_nested_start)) > 0


def _compute_nesting_depths(fragments: Column) -> Column:
    """Return each fragment's ``depth``, index (``place``) and start tag flag (``opens``). The first has depth 0.

    Every fragment opens or closes an element, so its index and its rank among its own kind determine its depth.
    """

    def build_entries(is_start_tag: bool) -> Column:
        indices = array_compact(
            transform(
                fragments,
                lambda fragment, index: when(
                    fragment.startswith("</") != is_start_tag, index
                ),
            )
        )

        def build_entry(index: Column, rank: Column) -> Column:
            depth = 2 * rank - index if is_start_tag else index - 2 * rank - 2
            return struct(
                depth.alias("depth"),
                index.alias("place"),
                lit(is_start_tag).alias("opens"),
            )

        return transform(indices, build_entry)

    return concat(build_entries(True), build_entries(False))


def _group_fragments_by_element(fragments: Column) -> Column:
    """Group fragments by their innermost element. Sorting by depth puts them right after its start tag."""

    def split_into_groups(sorted_entries: Column) -> Column:
        def get_group_start(entry: Column, index: Column) -> Column:
            return when(
                entry.opens
                | ~entry.depth.eqNullSafe(get(sorted_entries, index - 1).depth),
                index,
            )

        def slice_groups(starts: Column) -> Column:
            ends = array_append(F.slice(starts, 2, size(starts)), size(sorted_entries))
            return zip_with(
                starts,
                ends,
                lambda start, end: F.slice(sorted_entries, start + 1, end - start),
            )

        return let(
            array_compact(transform(sorted_entries, get_group_start)), slice_groups
        )

    return let(sort_array(_compute_nesting_depths(fragments)), split_into_groups)


def _with_position(entry: Column, fragment: Column) -> Column:
    return struct(entry.place.alias("place"), fragment.alias("html"))


def _decode_entities(value: Column, in_attribute: bool = False) -> Column:
    # In a URL, "&copy=1" is a query parameter, not a copyright sign.
    legacy_name_pattern = f"(?:{_NAMES_WITHOUT_SEMICOLON})" + (
        r"(?![=\p{Alnum}])" if in_attribute else ""
    )
    token_pattern = rf"[^&]++|&(?:#\d++;?|#[xX]\p{{XDigit}}++;?|\p{{Alnum}}++;|{legacy_name_pattern})?"
    entity_map = from_json(lit(_NAMED_ENTITIES), "map<string,string>")

    def decode_named_entity(token: Column) -> Column:
        # An unknown name may still start with a legacy entity name that needs no semicolon.
        names = array(token, regexp_extract(token, f"^&{legacy_name_pattern}", 0))
        candidates = transform(
            names,
            lambda name: concat(entity_map[name], substr(token, length(name) + 1)),
        )
        return coalesce(get(array_compact(candidates), 0), token)

    decoded_tokens = transform(
        regexp_extract_all(value, lit(token_pattern), 0),
        lambda token: when(
            token.startswith("&#"), let(_parse_code_point(token), _decode_code_point)
        )
        .when(token.startswith("&") & (token != "&"), decode_named_entity(token))
        .otherwise(token),
    )
    # Fast path: most values have no entities, or only "&amp;" between query parameters.
    ampersands_decoded = replace(value, lit("&amp;"), lit("&"))
    return when(value.rlike("&(?!amp;)"), array_join(decoded_tokens, "")).otherwise(
        ampersands_decoded
    )


def _parse_code_point(entity: Column) -> Column:
    """Parse a numeric entity's code point. Return null above seven significant digits, well outside Unicode."""
    digits = regexp_extract(entity, r"0*(\p{XDigit}+)", 1)
    code_point = when(entity.rlike("[xX]"), conv(digits, 16, 10)).otherwise(digits)
    return when(length(digits) <= 7, code_point.cast("int"))


def _decode_code_point(number: Column) -> Column:
    is_valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    return (
        when(
            number.between(128, 159),
            substr(lit(_WINDOWS_1252_CHARS), number - 127, lit(1)),
        )
        .when(is_valid, decode(unhex(lpad(F.hex(number), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
