"""Test value parsing and format validation. The malformed values are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from areapulse.functions import clock, geo, values
from areapulse.functions.lists import parse_object_array
from tests.support import make_string_table


def evaluate_expression(spark, expression, texts):
    """Evaluate an expression over the ``text`` column and map each input string to its result."""
    df = spark.createDataFrame(
        make_string_table(["text"], [{"text": text} for text in texts])
    )
    return dict(df.select("text", expression).collect())


def test_batch_timestamps_require_valid_time_and_exact_format(spark):
    valid = {
        "2024-02-29-23:59:59": datetime(2024, 2, 29, 23),
        "1969-12-31-23:00:00": datetime(1969, 12, 31, 23),
        # This hour falls in a DST gap in the session time zone.
        "2025-03-09-02:30:00": datetime(2025, 3, 9, 2),
    }
    invalid = [
        "2025-02-29-10:00:00",
        "2025-01-01-24:00:00",
        "2025-01-01-10:00:60",
        "2025-01-01 10:00:00",
        "2025-1-01-10:00:00",
        "2025-01-01-10:00:00\n",
        " 2025-01-01-10:00:00",
        "２０２５-01-01-10:00:00",
        "0000-01-01-10:00:00",
        "",
        None,
    ]
    hours = evaluate_expression(
        spark,
        clock.epoch_hour_to_timestamp(clock.batch_epoch_hour("text")),
        [*valid, *invalid],
    )
    assert hours == {**valid, **dict.fromkeys(invalid)}


def test_reading_timestamps_require_minute_precision(spark):
    seconds = evaluate_expression(
        spark,
        clock.reading_epoch_seconds("text"),
        ["1970-01-02 01:05", "1970-01-02 01:05:00"],
    )
    assert seconds == {"1970-01-02 01:05": 90_300, "1970-01-02 01:05:00": None}


def test_date_range_requires_two_valid_dates(spark):
    reversed_range, *invalid_ranges = [
        "2025-01-05~2025-01-02",
        "2025-01-01~2025-02-30",
        "2025-01-01 ~ 2025-01-02",
        "상시",
    ]
    date_ranges = evaluate_expression(
        spark, clock.parse_date_range("text"), [reversed_range, *invalid_ranges]
    )
    assert date_ranges == {
        reversed_range: (date(2025, 1, 5), date(2025, 1, 2)),
        **dict.fromkeys(invalid_ranges),
    }


def test_number_parsing_accepts_only_plain_decimals(spark):
    numbers = {
        "007": 7.0,
        "-1.50": -1.5,
        "0.000": 0.0,
        "0.001": 0.001,
        "9" * 12: 999_999_999_999.0,
    }
    texts = [
        *numbers,
        "",
        "-",
        "None",
        "nan",
        "1,200",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "9" * 13,
        "１",
        None,
    ]
    assert evaluate_expression(spark, values.number("text"), texts) == {
        text: numbers.get(text) for text in texts
    }
    positive = {text: value for text, value in numbers.items() if value > 0}
    assert evaluate_expression(spark, values.parse_positive_number("text"), texts) == {
        text: positive.get(text) for text in texts
    }


def test_congestion_labels_must_match_exactly(spark):
    ranks = {
        "여유": 1,
        "보통": 2,
        "약간 붐빔": 3,
        "붐빔": 4,
        "약간붐빔": None,
        " 붐빔": None,
        None: None,
    }
    assert evaluate_expression(spark, values.congestion_rank("text"), ranks) == ranks


def parse_expected_entries(text):
    try:
        parsed = json.loads(text)
    except (TypeError, ValueError):
        return []
    objects = (
        [entry for entry in parsed if isinstance(entry, dict)]
        if isinstance(parsed, list)
        else []
    )
    return [(entry.get("A"), entry.get("B")) for entry in objects]


def test_parse_object_array_matches_strict_json_parser(spark):
    valid_arrays = [
        '[{"A": "1", "B": "x\\"y"}, {"B": null}, {}]',
        '[{"A": "[,\\"{"}, null, "{\\"A\\": \\"2\\"}", 3, [{"A": "4"}], {"a": "5"}]',
        ' [ {"A": "1", "A": "2", "C": {"A": "3"}} ]\n',
        '["\\u007b}", {"A": "{}"}]',
    ]
    texts = {
        None,
        "",
        "None",
        "[]",
        "null",
        '{"A": "1"}',
        "[{'A': '1'}]",
        *valid_arrays,
    }
    texts |= {text[:end] for text in valid_arrays for end in range(len(text))}
    texts |= {
        text + suffix
        for text in valid_arrays
        for suffix in ("]", ",[]", "[]", " x", "}", "]}}", '],"seal":[]}} x')
    }
    rng = random.Random(1)
    for text in valid_arrays * 50:
        position = rng.randrange(len(text))
        texts.add(
            text[:position]
            + rng.choice('[]{}",: \\')
            + text[position + rng.randrange(2) :]
        )

    actual = evaluate_expression(spark, parse_object_array("text", ["A", "B"]), texts)
    assert {text: entries or [] for text, entries in actual.items()} == {
        text: parse_expected_entries(text) for text in texts
    }


def test_great_circle_distance_across_antimeridian(spark):
    coordinates_df = spark.createDataFrame(
        [("179.999", "0.001", "-179.999", "0")],
        "a string, b string, c string, d string",
    )
    origin = geo.position("a", "b")
    target = geo.position("c", "b")
    invalid_position = geo.position("c", "d")
    distance_metres, is_null = coordinates_df.select(
        geo.great_circle_metres(origin, target), F.isnull(invalid_position)
    ).first()
    assert distance_metres == pytest.approx(222.39, abs=0.01)
    assert is_null
