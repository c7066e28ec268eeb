"""Tests for parsing a single response body. The malformed bodies are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from areapulse.functions import bodies

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(), children, max_size=4),
    max_leaves=12,
)


def decode_section(text):
    return bodies.parse_root(f'{{"CITYDATA": {{"S": {text}}}}}')["S"]


@pytest.mark.parametrize(
    "body",
    [
        " ",
        "<html>busy</html>",
        '{"CITYDATA": {"A": 1}',
        '{"CITYDATA": {}} trailing',
        '{"CITYDATA": {}}{}',
        "{'CITYDATA': {}}",
        '{"CITYDATA": {/* note */}}',
        '{"CITYDATA": {"A": 1,}}',
        '{"CITYDATA": {"A": NaN}}',
        '{"CITYDATA": {"A": -Infinity}}',
        '{"CITYDATA": {"A": 01}}',
        '{"CITYDATA": {"A": "line\nbreak"}}',
        '[{"CITYDATA": {}}]',
        '{"citydata": {}}',
        '{"CITYDATA": null}',
        '{"CITYDATA": "{}"}',
        '{"CITYDATA": []}',
        '{"CITYDATA": {}, "CITYDATA": 1}',
    ],
)
def test_parse_root_returns_none_for_invalid_body(body):
    assert bodies.parse_root(body) is None


def test_duplicate_keys_keep_last_value():
    assert bodies.parse_root(
        '\n{"CITYDATA": 1, "CITY\\u0044ATA": {"A": "x", "A": "y"}} '
    ) == {"A": "y"}


@given(JSON_VALUES, st.booleans(), st.sampled_from([None, 2]))
def test_json_values_round_trip(value, ensure_ascii, indent):
    text = json.dumps(value, ensure_ascii=ensure_ascii, indent=indent)
    assert bodies.to_json(decode_section(text)) == json.dumps(
        value, ensure_ascii=False, separators=(",", ":")
    )


@pytest.mark.parametrize(
    "number",
    ["12345678.50", "1E+400", "-0", "0.10", "9" * 5000],
    ids=lambda text: text[:12],
)
def test_numeric_literals_are_preserved(number):
    assert bodies.flatten(decode_section(f'{{"A": {number}, "B": [{number}]}}')) == {
        "A": number,
        "B": f"[{number}]",
    }


def test_only_lone_surrogates_are_replaced():
    replacement = "\N{REPLACEMENT CHARACTER}"
    pair = "\\ud83d" + "\\ude00"
    lone_high = "\\ud83d"
    lone_low = "\\uDE00"
    text = f'["{pair}", "{lone_high}x", "{lone_low}{pair}", "\\{lone_high}"]'
    assert decode_section(text) == [
        "\N{GRINNING FACE}",
        f"{replacement}x",
        f"{replacement}\N{GRINNING FACE}",
        lone_high,
    ]


@pytest.mark.parametrize(
    ("text", "shape", "records", "defect"),
    [
        ("null", "null", 0, None),
        ("[ ]", "empty", 0, None),
        ("{ }", "empty", 0, None),
        ('""', "empty", 0, None),
        ("-0.0e3", "empty", 0, None),
        ("false", "empty", 0, None),
        ('{"A": null}', "object", 1, None),
        ('[{}, {"A": 1}]', "array", 2, None),
        ('[{}, null, "{}", [{}]]', "array", 1, "stray_elements"),
        ('"{}"', "scalar", 0, "scalar_section"),
        ('"0"', "scalar", 0, "scalar_section"),
        ("0.5", "scalar", 0, "scalar_section"),
        ("true", "scalar", 0, "scalar_section"),
    ],
)
def test_section_type_record_count_and_defect_reason(text, shape, records, defect):
    section = decode_section(text)
    assert (
        bodies.get_json_type(section),
        len(bodies.extract_records(section)),
        bodies.get_defect_reason(section),
    ) == (
        shape,
        records,
        defect,
    )


def test_objects_are_flattened_at_any_depth():
    record = decode_section(
        '{"A": {"B": {"C": " x ", "D": {}}, "E": null}, "F": [{"G": true}], "H": false}'
    )
    assert bodies.flatten(record) == {
        "A.B.C": " x ",
        "A.E": None,
        "F": '[{"G":true}]',
        "H": "false",
    }


def test_nesting_beyond_recursion_limit_round_trips_and_is_validated():
    nested_json = '[1.50,{"]":' * 30_000 + '"NaN"' + ',"b":[]}]' * 30_000
    assert bodies.flatten(decode_section(f'{{"A": {nested_json}}}')) == {
        "A": nested_json
    }
    for malformed_json in (
        nested_json[:-1],
        nested_json + "]",
        nested_json.replace('"NaN"', "NaN"),
        nested_json.replace('"NaN"', "-[]"),
        nested_json[:-1] + "}",
    ):
        assert bodies.parse_root(f'{{"CITYDATA": {{"A": {malformed_json}}}}}') is None
