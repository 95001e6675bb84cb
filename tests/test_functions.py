"""Test column expressions against Python's built-in parsers. Malformed inputs are synthetic."""

import csv
import math
import string
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from fitmill.functions.csv import (
    is_numeric_line,
    quote_if_needed,
    split_fields,
    split_numbers,
)
from fitmill.functions.geo import mean_radius_distance_km, plain_km
from fitmill.functions.logistic import log_loss, sigmoid
from fitmill.functions.numbers import (
    all_finite,
    has_only_numeric_characters,
    parse_number,
)
from fitmill.functions.text import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARACTERS,
    flag_is_yes,
    flag_not_falsy,
    header_name,
)
from fitmill.functions.times import parse_any_time, parse_standard_time
from fitmill.operators.frames import create_small_dataframe
from tests.tables import NOT_NUMBERS, NUMBERS, TIMES


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def evaluate_expression(spark, texts, expression):
    df = create_small_dataframe(spark, zip(texts), "text string")
    df = df.withColumn("is_plain", has_only_numeric_characters(["text"]))
    return dict(df.select("text", expression).collect())


def parse_csv_line(line):
    return next(csv.reader([line]))


def python_number(text):
    try:
        return float(text) if text.strip().isascii() and "_" not in text else None
    except ValueError:
        return None


def parse_timestamp(text, formats):
    for fmt in formats:
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def test_split_fields_matches_csv_reader_on_all_short_lines(spark):
    lines = generate_all_strings('a," ', 7)
    assert evaluate_expression(spark, lines, split_fields("text")) == {
        line: parse_csv_line(line) for line in lines
    }


def test_long_lines_are_split_without_truncation(spark):
    lines = ['"' + 'a"",' * 20_000 + '",x', ",".join(['"1"'] * 20_000)]
    assert evaluate_expression(spark, lines, split_fields("text")) == {
        line: parse_csv_line(line) for line in lines
    }
    assert list(
        evaluate_expression(spark, lines, is_numeric_line("text", 31)).values()
    ) == [False, True]


def test_numeric_line_detection_and_parsing_match_python(spark):
    lines = generate_all_strings('1,". ', 6) + [
        f"0,{text}" for text in NUMBERS + NOT_NUMBERS
    ]
    expected = {line: list(map(python_number, parse_csv_line(line))) for line in lines}
    is_numeric = {
        line: len(values) >= 2 and None not in values
        for line, values in expected.items()
    }
    assert evaluate_expression(spark, lines, is_numeric_line("text", 2)) == is_numeric
    actual = evaluate_expression(
        spark, [line for line in lines if is_numeric[line]], split_numbers("text")
    )
    assert all(repr(values) == repr(expected[line]) for line, values in actual.items())


@pytest.mark.parametrize("shortcut", [None, "is_plain"])
def test_number_parsing_matches_python(spark, shortcut):
    texts = (
        generate_all_strings("1.-+e d", 4)
        + NUMBERS
        + NOT_NUMBERS
        + ["1e999", "　iNf\x85", "infinit"]
    )
    parsed = evaluate_expression(spark, texts, parse_number("text", shortcut))
    assert {text: repr(value) for text, value in parsed.items()} == {
        text: repr(python_number(text)) for text in texts
    }


def test_timestamp_parsing_matches_python(spark):
    days = [
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "1900-02-29",
        "2000-02-29",
        "2023-00-10",
    ]
    texts = (
        TIMES
        + [f"{day} 1:02:03" for day in days]
        + ["2023-03-04 07:05:09\n", "3/4/23 7:05"]
    )
    formats = [
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%d %H:%M",
        "%m/%d/%Y %H:%M:%S",
        "%m/%d/%Y %H:%M",
    ]
    expected_strict = {text: parse_timestamp(text, formats[:1]) for text in texts}
    expected_lenient = {text: parse_timestamp(text.strip(), formats) for text in texts}
    assert (
        evaluate_expression(spark, texts, parse_standard_time("text"))
        == expected_strict
    )
    assert evaluate_expression(spark, texts, parse_any_time("text")) == expected_lenient


def test_whitespace_pattern_matches_whitespace_characters(spark):
    is_space = evaluate_expression(
        spark, map(chr, range(0x3100)), col("text").rlike(WHITESPACE_PATTERN)
    )
    assert (
        "".join(sorted(char for char in is_space if is_space[char]))
        == WHITESPACE_CHARACTERS
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["Y", " y\xa0", "\tY"], [1, 1]),
        (["N", "n ", "0", "false", "", " ", None], [0, 0]),
        (["1", "true", "YES", "NO", "Ｙ", "N N"], [0, 1]),
    ],
)
def test_flag_parsing(spark, texts, expected):
    parsed = evaluate_expression(
        spark, texts, array(flag_is_yes("text"), flag_not_falsy("text"))
    )
    assert parsed == dict.fromkeys(texts, expected)


def test_header_names_are_trimmed_and_lower_cased(spark):
    names = ["\xa0Vendor_ID\t", string.ascii_uppercase, "PIC\N{KELVIN SIGN}UP"]
    normalised = evaluate_expression(spark, names, header_name(col("text")))
    assert normalised == {name: name.strip().lower() for name in names}


def test_fields_are_quoted_only_when_needed_to_round_trip(spark):
    for text, field in evaluate_expression(
        spark, generate_all_strings('a," ', 4), quote_if_needed(col("text"))
    ).items():
        assert parse_csv_line(f"{field},1") == [text, "1"]
        assert (field == text) == (parse_csv_line(f"{text},1") == [text, "1"])


def test_distances_along_the_equator(spark):
    columns = ["lon1", "lat1", "lon2", "lat2"]
    routes = [
        (0.0, 0.0, lon, 0.0) for lon in (0.0, 1.0, 180.0, math.inf, None, math.nan)
    ]
    df = create_small_dataframe(
        spark, routes, ", ".join(f"{name} double" for name in columns)
    )
    plain_distances, mean_radius_distances = zip(
        *df.select(plain_km(columns), mean_radius_distance_km(columns)).collect()
    )
    tolerance = {"abs": 1e-6, "nan_ok": True}
    assert plain_distances == pytest.approx(
        (0, 111.194927, 20015.086796, None, None, math.nan), **tolerance
    )
    assert mean_radius_distances == pytest.approx(
        (0.000403, 111.195080, None, None, None, math.nan), **tolerance
    )


@pytest.mark.parametrize("width", [2, 29])
def test_all_finite_filters_out_rows_with_any_non_finite_value(spark, width):
    columns = [f"c{i}" for i in range(width)]
    padding = [1e308] * (width - 1)
    non_finite = (None, math.nan, math.inf, -math.inf)
    rows = [
        [0.0, *padding],
        *([value, *padding] for value in non_finite),
        *([*padding, value] for value in non_finite),
    ]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )
    assert df.where(all_finite(columns)).count() == 1


def test_sigmoid_and_log_loss_are_finite_for_extreme_margins(spark):
    df = create_small_dataframe(
        spark, [(1000.0, 0), (-1000.0, 1), (0.0, 1)], "margin double, label int"
    )
    margin = col("margin")
    assert df.select(
        sigmoid(margin), log_loss(margin, col("label"), 3.0)
    ).collect() == [
        (1.0, 1000.0),
        (0.0, 3000.0),
        (0.5, pytest.approx(3 * math.log(2))),
    ]
