"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions import strict_json, text, times
from civitide.operators.transit.boards import delay_category
from civitide.schemas import LONG, TEXT, record
from tests.support import frame, records, utc


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, data_type: str, expected: dict) -> None:
        input_df = frame(spark, f"given {data_type}", [(value,) for value in expected])
        actual = records(input_df.withColumn("found", column_fn("given")))
        assert {row["given"]: row["found"] for row in actual} == expected

    return assert_outputs


def test_clean_text(check):
    allowed_chars = "./[]:(),;{}-_=+$%*"
    expected = {
        "a/news": "a ews",
        "x\ny": "xy",
        " Café  & co! ": "Café co",
        "km²\xa0📊": "km²",
    }
    check(
        text.clean_text,
        "string",
        expected | {allowed_chars: allowed_chars, "a/N": "a/N", "&": "", None: None},
    )


def test_clean_text_with_fix_newlines_replaces_only_line_breaks(check):
    expected = {"a/news": "a/news", "x\r\ny": "x y"}
    check(lambda column: text.clean_text(column, fix_newlines=True), "string", expected)


def test_slug(check):
    check(text.slug, "string", {"Open  Maps & Data (Bêta)!": "open-maps-data-(bêta)"})


def test_says_true_accepts_padded_text_only_with_strip(check):
    common_cases = {"True": True, "1": False, "": False, None: False}
    check(text.says_true, "string", common_cases | {" true": False})
    check(
        lambda column: text.says_true(column, strip=True),
        "string",
        common_cases | {" TRUE\t\n": True},
    )


def test_plain_decimal(check):
    invalid = dict.fromkeys(["1e2", "+1", " 1", "1.", ".5", "43,9", "1\n", "NaN", ""])
    check(text.plain_decimal, "string", invalid | {"-79.5": -79.5, "7": 7.0})


def test_csv_fields(check):
    long_field = "x" * 100_000
    expected = {
        'a,"b,""c""", d,': ["a", 'b,"c"', " d", ""],
        '"",x"y': ["", 'x"y'],
        "": [""],
    }
    check(text.csv_fields, "string", expected | {f'"{long_field}"': [long_field]})


def test_clock_seconds(check):
    invalid = dict.fromkeys(
        ["13:20", " 8:05:00", "-1:10:00", "1:60:00", "100:00:00", "1:00:00\n"]
    )
    check(
        times.clock_seconds, "string", invalid | {"5:10:01": 18601, "25:10:00": 90600}
    )


def test_calendar_date(check):
    valid = dict.fromkeys(["20240229", "2024-02-29"], date(2024, 2, 29))
    invalid = dict.fromkeys(
        ["20230229", "2024-0229", "2024-2-9", "2024-02-29 ", "2024"]
    )
    check(times.calendar_date, "string", valid | invalid)


def test_iso_epoch_millis(check):
    variants = [
        "2020-05-01T12:30:45.987654",
        "2020-05-01 12:30:45Z",
        "2020-05-01T07:30:45-05:00",
    ]
    expected = dict.fromkeys([*variants, "2020-05-01T14:30:45+0200"], 1588336245000)
    expected |= {"2020-05-01": 1588291200000, "2020-05-01T12:30Z": 1588336200000}
    invalid = dict.fromkeys(["unknown", "", "2020", "2020-13-01", "now", None])
    check(times.iso_epoch_millis, "string", expected | invalid)


def test_local_times_across_dst_transition(check):
    dst_time = utc("2024-11-03 05:30:00.250")
    standard_time = utc("2024-11-03 06:30:00.250")
    local_time = datetime(2024, 11, 3, 1, 30, 0, 250_000)
    check(
        lambda column: times.to_local_timestamp(column, TIMEZONE),
        "timestamp",
        {dst_time: local_time, standard_time: local_time},
    )
    check(
        lambda column: times.local_hour(column, TIMEZONE),
        "timestamp",
        {dst_time: 1, standard_time: 1},
    )
    dates = {
        utc("2024-11-03 03:59:59"): date(2024, 11, 2),
        utc("1970-01-01"): date(1969, 12, 31),
    }
    check(lambda column: times.local_date(column, TIMEZONE), "timestamp", dates)


def test_out_of_range_epoch_returns_null(check):
    expected = {1500: utc("1970-01-01 00:00:01.5"), 2**62: None}
    check(
        lambda column: times.try_epoch_to_timestamp(F.col(column), per_second=1000),
        "bigint",
        expected,
    )


def test_delay_category_boundaries(check):
    expected = {
        -330: "early",
        -329: "on-time",
        269: "on-time",
        270: "delayed",
        None: "on-time",
    }
    check(
        lambda column: delay_category(times.round_to_minutes(column)),
        "bigint",
        expected,
    )


def test_strict_json_distinguishes_malformed_input_from_type_mismatch(spark):
    schema = record(name=TEXT, size=LONG)
    parsed = F.col("parsed")
    expected = {
        '{"name": "a", "size": 1, "more": []}': (True, True, "a"),
        '{"name": null}': (True, True, None),
        '{"name": 1}': (True, False, None),
        '{"size": "1", "name": "a"}': (True, False, "a"),
        '[{"name": "a"}]': (True, False, None),
    }
    malformed = [
        '{"name": "a"',
        '{"name": "a"} x',
        '{"name": "a"}}',
        "{'name': 'a'}",
        "",
        None,
    ]
    input_df = frame(
        spark, "given string", [(value,) for value in [*expected, *malformed]]
    )
    result_df = input_df.withColumn(
        "parsed", strict_json.parse_document("given", schema)
    ).select(
        "given",
        strict_json.is_complete(parsed),
        strict_json.is_well_typed(parsed, schema),
        strict_json.extract_value("parsed", schema, "name"),
    )
    actual = {document: tuple(rest) for document, *rest in result_df.collect()}
    assert {document: actual[document] for document in expected} == expected
    assert {actual[document][:2] for document in malformed} == {(False, False)}
