"""Recover the complete records from a truncated JSON array. Used only for corrupt files."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickerlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WHITESPACE_PATTERN = "[ \t\r\n]*"
_LITERALS = ("true", "false", "null", "NaN", "-Infinity")
# Suffixes that can complete a truncated string, escape sequence, number or literal.
_COMPLETION_SUFFIXES = (
    "",
    '"',
    'n"',
    '0000"',
    "0",
    *(literal[offset:] for literal in _LITERALS for offset in range(1, len(literal))),
)


def salvage_records(body: Column) -> Column:
    """Close a truncated JSON array of objects after its last complete element. Return null for any other text."""

    @arrow_udf("string")
    def salvage(bodies: pa.Array) -> pa.Array:
        return pa.array(map(close_array, bodies.to_pylist()), pa.string())

    return salvage(body)


def close_array(text: str | None) -> str | None:
    """Close a truncated array without reserializing it, preserving record order, fields and formatting."""
    if not (
        opening_match := re.match(
            rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?={{)", text or ""
        )
    ):
        return None
    decoder = json.JSONDecoder(parse_int=str)
    separator = re.compile(
        rf"{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?={{|\Z)|\Z)"
    )
    start, end = opening_match.end(), None
    while start < len(text):
        try:
            _, end = decoder.raw_decode(text, start)
        except json.JSONDecodeError:
            if not any(
                _is_truncated_json(decoder, text[start:] + suffix)
                for suffix in _COMPLETION_SUFFIXES
            ):
                return None
            break
        except RecursionError:
            return None
        if not (separator_match := separator.match(text, end)):
            return None
        start = separator_match.end()
    return end and f"{text[:end]}]"


def _is_truncated_json(decoder: json.JSONDecoder, text: str) -> bool:
    try:
        decoder.raw_decode(text)
    except json.JSONDecodeError as error:
        return error.pos == len(text)
    return False
