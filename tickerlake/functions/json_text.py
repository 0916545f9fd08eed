"""Strict, type-aware JSON parsing on top of ``from_json``.

On its own, ``from_json`` coerces ``7`` to the string "7" and "NaN" to a number, accepts a single object as
an array, and ignores trailing content after the first value. Two steps make it strict:

* every string is prefixed with a type tag before parsing, so values read as text retain their JSON type;
* the document is wrapped in an envelope with untagged keys, which stays intact only if the document
  is exactly one complete value.

The ``parse_*`` functions return tagged values and the ``as_*`` functions unwrap them.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    btrim,
    concat,
    forall,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    substr,
    to_json,
    transform,
    transform_keys,
    when,
)

from tickerlake.functions.binding import let

_STRING_PREFIX = "s"
_STRING_PATTERN = r'"((?:[^"\\]+|\\.)*+"?)'
_QUOTED_NON_FINITE_PATTERN = r'":"(NaN|-?Infinity)"'


def parse_object(text: Column, fields: Iterable[str] | None = None) -> Column:
    """Parse a JSON object into a struct of ``fields``, or a map if omitted. Return null for any other text."""
    return _parse(text, _build_object_schema(fields), allow_nan=False)


def parse_records(text: Column, fields: Iterable[str] | None = None) -> Column:
    """Parse a JSON array of objects, allowing unquoted NaN. Return null for any other text."""
    elements = _parse(text, f"array<{_build_object_schema(fields)}>", allow_nan=True)
    return let(
        elements,
        lambda array: when(forall(array, lambda item: item.isNotNull()), array),
    )


def field(parsed: Column, name: str) -> Column:
    """Return the named field of a parsed object."""
    return parsed[_STRING_PREFIX + name]


def members(parsed: Column) -> Column:
    """Untag the keys of an object parsed without a field list. Duplicate keys keep their last value."""
    keys = map_keys(parsed)
    entries = map_entries(parsed)
    last_entries = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size(keys)), entry.key),
    )
    deduplicated = when(size(array_distinct(keys)) == size(keys), parsed).otherwise(
        map_from_entries(last_entries)
    )
    return transform_keys(deduplicated, lambda key, _: substr(key, lit(2)))


def json_type(value: Column) -> Column:
    """Return a value's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return the untagged text of a JSON string, or null for any other type."""
    return when(value.startswith(_STRING_PREFIX), substr(value, lit(2)))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    # Spark adds quotes around unquoted NaN and Infinity.
    return when(
        ~value.startswith(_STRING_PREFIX), btrim(value, lit('"')).try_cast("double")
    )


def as_strings(value: Column) -> Column:
    """Parse a JSON array containing only strings. Return null for any other value."""
    items = transform(
        from_json(when(value.startswith("["), value), "array<string>"), as_string
    )
    return let(
        items, lambda array: when(forall(array, lambda item: item.isNotNull()), array)
    )


def serialize_records(records: Column, numeric_fields: Iterable[str]) -> Column:
    """Serialize an array of structs as single-line JSON, keeping null fields and writing NaN unquoted."""
    text = to_json(records, {"ignoreNullFields": "false"})
    field_pattern = "|".join(numeric_fields)
    return (
        regexp_replace(
            text, f'"({field_pattern}){_QUOTED_NON_FINITE_PATTERN}', '"$1":$2'
        )
        if field_pattern
        else text
    )


def _build_object_schema(fields: Iterable[str] | None) -> str:
    if fields is None:
        return "map<string,string>"
    return (
        "struct<"
        + ",".join(f"`{_STRING_PREFIX}{name}`:string" for name in fields)
        + ">"
    )


def _parse(text: Column, value_type: str, allow_nan: bool) -> Column:
    tagged = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_PREFIX}$1')
    parsed = from_json(
        concat(lit('{"envelope":{"value":'), tagged, lit(',"end":null}}')),
        f"envelope map<string,{value_type}>, broken string",
        {
            "columnNameOfCorruptRecord": "broken",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(allow_nan).lower(),
        },
    )

    def unwrap(result: Column) -> Column:
        has_expected_keys = map_keys(result.envelope) == lit(["value", "end"])
        return when(
            result.broken.isNull() & has_expected_keys, result.envelope["value"]
        )

    return let(parsed, unwrap)
