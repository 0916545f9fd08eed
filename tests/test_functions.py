"""Tests for column functions. The malformed JSON and HTML inputs are synthetic."""

import html
import json
from html.entities import html5

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_size, lit, struct, transform_values

from tests import brute_force
from tests.helpers import (
    INF,
    NAN,
    assert_rows,
    parse_datetime,
    day,
    evaluate_column_function,
)
from tickerlake.functions import dates, html_text, json_text, numbers, slots

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
date_like_strings = st.from_regex(
    r"[ +]?[0-9]{3,5}(-[0-9]{0,3}){0,3}[ Tx]?.?", fullmatch=True, alphabet="0123-+ Tx"
)


def assert_column_results(spark, function, cases, input_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, list(cases), input_type),
            )
        )
        == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_date_parsing(spark, either_mode):
    valid = {
        "2024-3-5": "2024-03-05",
        " 2024-03-05Tx ": "2024-03-05",
        "2024": "2024-01-01",
        "0999-7": "0999-07-01",
    }
    invalid = [
        None,
        "",
        "03/05/2024",
        "2024-02-30",
        "+2024-03-05",
        "20240-3-5",
        "0000-01-01",
        "2024-03 1",
        "2024-",
    ]
    assert_column_results(
        spark,
        dates.read_day,
        {text: day(value) for text, value in valid.items()} | dict.fromkeys(invalid),
    )


@few_examples
@given(st.lists(date_like_strings, min_size=40))
def test_date_parsing_matches_python_reference(spark, texts):
    assert evaluate_column_function(spark, dates.read_day, texts) == [
        brute_force.parse_date(text) for text in texts
    ]


def test_timestamp_parsing(spark, either_mode):
    valid = {
        "2024-03-10T02:30:00.250000": "2024-03-10 02:30:00.25",
        " 2024-3-5 09:05:00 ": "2024-03-05 09:05",
        "2024-03": "2024-03-01",
    }
    invalid_times = [
        "09:05",
        "9:05:00",
        "09:05:00Z",
        "09:05:00.12345Z",
        "09:05:00.1234567",
        "24:00:00",
        "09:05:00.1+0100",
    ]
    invalid = dict.fromkeys(f"2024-03-05T{time}" for time in invalid_times)
    assert_column_results(
        spark,
        dates.read_time,
        {text: parse_datetime(value) for text, value in valid.items()} | invalid,
    )


def test_timestamp_formatting_and_flooring_ignore_session_time_zone(spark):
    in_dst_gap = parse_datetime("2024-03-10 02:30:05.25")
    whole_second = parse_datetime("2024-08-01 09:05")
    assert_column_results(
        spark,
        dates.format_bar_time,
        {in_dst_gap: "2024-03-10 02:30:05"},
        "timestamp_ntz",
    )
    format_cases = {
        in_dst_gap: "2024-03-10T02:30:05.250000",
        whole_second: "2024-08-01T09:05:00.000000",
    }
    assert_column_results(spark, dates.format_fetch_time, format_cases, "timestamp_ntz")
    floor_cases = {
        in_dst_gap: parse_datetime("2024-03-10 02:00"),
        whole_second: parse_datetime("2024-08-01 08:00"),
    }
    assert_column_results(
        spark, lambda time: dates.floor_to_hours(time, 2), floor_cases, "timestamp_ntz"
    )


def test_safe_cast_to_long(spark, either_mode):
    cases = {
        1200.9: 1200,
        -1.9: -1,
        -(2.0**63): -(2**63),
        2.0**63: None,
        NAN: None,
        INF: None,
        None: None,
    }
    assert_column_results(spark, numbers.whole_number, cases, "double")


def test_json_fields_preserve_types(spark, either_mode):
    def parse_field(text):
        value = json_text.field(json_text.parse_records(text, ["a"])[0], "a")
        return struct(
            json_text.json_type(value),
            json_text.as_string(value),
            json_text.as_number(value),
        )

    cases = {
        '"7"': ("string", "7", None),
        '"NaN"': ("string", "NaN", None),
        '""': ("string", "", None),
        r'"\"é\\"': ("string", '"é\\', None),
        "7": ("number", None, 7.0),
        "-1.5e3": ("number", None, -1500.0),
        "NaN": ("number", None, NAN),
        "-Infinity": ("number", None, -INF),
        "false": ("boolean", None, None),
        "null": ("null", None, None),
        '["x"]': ("array", None, None),
        '{"a": 1}': ("object", None, None),
        '1, "a": "last"': ("string", "last", None),
    }
    results = evaluate_column_function(
        spark, parse_field, [f'[{{"a": {value}}}]' for value in cases]
    )
    assert_rows(zip(cases, results), cases.items())


def test_duplicate_json_key_keeps_last_value(spark):
    def get_member_types(text):
        return transform_values(
            json_text.members(json_text.parse_object(text)),
            lambda _, v: json_text.json_type(v),
        )

    assert evaluate_column_function(
        spark, get_member_types, ['{"a": 1, "A": null, "a": "x"}']
    ) == [[("A", "null"), ("a", "string")]]


JSON_FRAGMENTS = [
    "[",
    "]",
    "{",
    "}",
    "[{",
    "}]",
    ",",
    '"a":',
    '"end":',
    '"',
    "\\",
    "1",
    "null",
    "NaN",
    " ",
    "{}",
    "[]",
]


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map("".join), min_size=60
    )
)
def test_parse_records_requires_valid_array_of_objects(spark, texts):
    def count_records(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return (
            len(value)
            if isinstance(value, list) and all(isinstance(item, dict) for item in value)
            else None
        )

    texts = [
        variant
        for text in texts
        for variant in (text, f"[{text}]", f'[{{"a":{text}}}]', f"[{{}}]{text}")
    ]
    expected_counts = {text: count_records(text) for text in texts}
    assert_column_results(
        spark,
        lambda text: array_size(json_text.parse_records(text, ["a"])),
        expected_counts,
    )


def test_serialize_records_preserves_null_and_unquoted_nan(spark):
    def serialize(number):
        record = struct(
            lit('"close":"NaN"').alias("note"),
            lit("NaN").alias("symbol"),
            number.alias("close"),
        )
        return json_text.serialize_records(array(record), ["close"])

    prefix = r'[{"note":"\"close\":\"NaN\"","symbol":"NaN","close":'
    assert_column_results(
        spark,
        serialize,
        {NAN: prefix + "NaN}]", -INF: prefix + "-Infinity}]", None: prefix + "null}]"},
        "double",
    )


def test_html_entity_decoding_matches_standard_library(spark, either_mode):
    numeric_entities = "&#45; &#45 &#X2d; &#0000065; &#0; &#150; &#129; &#xD800; &#x1F600; &#99999999999;".split()
    edge_cases = ["&amp;amp;", "&nothing;", "AT&T", "&", "&#;", "&ampere", "& amp;"]
    texts = [
        f"({entity})"
        for entity in [*numeric_entities, *edge_cases, *(f"&{name}" for name in html5)]
    ]
    assert_column_results(
        spark, html_text.text, {text: html.unescape(text) for text in texts}
    )


def test_text_extraction_strips_markup_and_trims_whitespace(spark):
    cases = {
        "\n <b>a</b>  b&nbsp;\u2003": "a  b",
        '<a title="x > y">a</a><!-- <b> -->': "a",
        "1 < 2 &lt;b&gt;": "1 < 2 <b>",
        "a<script>'<td>'</script><a href='cut": "a",
    }
    assert_column_results(spark, html_text.text, cases)


def test_get_attribute(spark):
    cases = {
        '<a href="/x?a=1&amp;b=2&copy=3">': "/x?a=1&b=2&copy=3",
        "<A title='href=no' HREF = '/it\"s'>": '/it"s',
        "<a\nhref=/x/y id=z>": "/x/y",
        "<a href>": "",
        '<a data-href="/x" hreflang="en">': None,
    }
    assert_column_results(
        spark, lambda tag: html_text.get_attribute(tag, "href"), cases
    )


def test_partition_value_validation(spark):
    valid = ["AAA", "^IDX", " ", "..", "50%41", "X:Y", "Å\n", "é" * 124]
    invalid = ["", "A/B", "A\0", "é" * 124 + "x"]
    assert_column_results(
        spark,
        slots.can_name_folder,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
